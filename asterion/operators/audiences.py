"""Who stars each tracked repository: one ledger per repository, its current stargazers,
what they have in common and which languages they use.

Counts that do not depend on a repository are taken once per stargazer before the rows
fan out to repositories, so an account that stars or owns very much adds few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterion.operators.ledger import event_star_columns

REPOSITORY_LEDGER_COLUMNS = ["repo_full_name", "login", "starred_at", "stars_added"]


def first_deliveries(events: DataFrame) -> DataFrame:
    """The earliest received of the events that share a ``delivery_id``."""
    others = [c for c in events.columns if c not in ("delivery_id", "received_at")]
    first = events.groupBy("delivery_id").agg(F.min(F.struct("received_at", *others)).alias("_first"))
    return first.select("delivery_id", "_first.*")


def repository_ledger(events: DataFrame, stargazers: DataFrame) -> DataFrame:
    """Every star and unstar of each repository once, however often it was received or fetched.

    ``events`` are valid star deliveries, ``stargazers`` the rows of backfill pages.
    """
    events = events.select("delivery_id", "received_at", "action", "starred_at", "repo_full_name", "sender_login")
    live = first_deliveries(events).select("repo_full_name", F.col("sender_login").alias("login"), *event_star_columns())
    fetched = stargazers.select("repo_full_name", "login", "starred_at", F.lit(1).cast("long").alias("stars_added"))
    return live.unionByName(fetched).distinct()


def current_stargazers(ledger: DataFrame) -> DataFrame:
    """``repo_full_name, login, starred_at`` of everyone whose latest row is a star.

    At the same time an unstar counts as the later one.
    """
    latest = ledger.groupBy("repo_full_name", "login").agg(
        F.max(F.struct("starred_at", (-F.col("stars_added")).alias("removed"))).alias("_last")
    )
    return latest.where(F.col("_last.removed") < 0).select("repo_full_name", "login", F.col("_last.starred_at").alias("starred_at"))


def shared_stargazers(current: DataFrame) -> DataFrame:
    """Each pair of repositories with common stargazers, and how much their audiences overlap.

    Stargazers of the same repositories are counted together before pairs are formed, so
    the number of pairs follows the different sets of repositories, not the stargazers.
    """
    sizes = current.groupBy("repo_full_name").agg(F.count(F.lit(1)).alias("stargazers"))
    starred = current.groupBy("login").agg(F.array_sort(F.collect_set("repo_full_name")).alias("repos"))
    alike = starred.where(F.size("repos") > 1).groupBy("repos").agg(F.count(F.lit(1)).alias("logins"))
    firsts = alike.select("repos", "logins", F.posexplode("repos").alias("_at", "repo_a"))
    pairs = firsts.select("repo_a", F.explode(F.expr("slice(repos, _at + 2, size(repos))")).alias("repo_b"), "logins")
    shared = pairs.groupBy("repo_a", "repo_b").agg(F.sum("logins").alias("shared"))
    a, b = (sizes.select(F.col("repo_full_name").alias(f"repo_{x}"), F.col("stargazers").alias(f"stargazers_{x}")) for x in "ab")
    overlap = F.col("shared") / (F.col("stargazers_a") + F.col("stargazers_b") - F.col("shared"))
    return shared.join(a, "repo_a").join(b, "repo_b").select(
        "repo_a", "repo_b", "stargazers_a", "stargazers_b", "shared", overlap.alias("overlap")
    )


def audience_languages(current: DataFrame, projects: DataFrame) -> DataFrame:
    """Languages that each repository's current stargazers use in their own ``projects``.

    ``developer_share`` is in percent of the stargazers who own any project.
    """
    used = projects.groupBy("stargazer_login", "language").agg(F.count(F.lit(1)).alias("n"))
    # An entry without language stands for the stargazer, to count all who own projects.
    owner = F.struct(F.lit(False).alias("is_language"), F.lit(None).cast("string").alias("language"), F.lit(0).cast("long").alias("n"))
    languages = F.collect_list(F.struct(F.lit(True).alias("is_language"), "language", "n"))
    owners = used.groupBy("stargazer_login").agg(F.concat(F.array(owner), languages).alias("languages"))
    rows = current.join(owners, current["login"] == owners["stargazer_login"]).select("repo_full_name", F.inline("languages"))
    counts = rows.groupBy("repo_full_name", "is_language", "language").agg(
        F.count(F.lit(1)).alias("developers"), F.sum("n").alias("projects")
    )
    all_owners = F.max(F.when(~F.col("is_language"), F.col("developers"))).over(Window.partitionBy("repo_full_name"))
    shares = counts.withColumn("developer_share", 100.0 * F.col("developers") / all_owners)
    return shares.where("is_language").select("repo_full_name", "language", "developers", "projects", "developer_share")


def notable_new_stargazers(ledger: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the ``k`` developers with the most-starred own repository among those who
    starred for the first time in it; ties go by login."""
    if not isinstance(k, int) or isinstance(k, bool) or k < 0:
        raise ValueError(f"{k!r} is no number of developers per week; give 0 or more")
    first = ledger.where(F.col("stars_added") > 0).groupBy(F.col("login").alias("developer_login")).agg(
        F.min("starred_at").alias("first_starred_at")
    )
    found = profiles.join(first, "developer_login").withColumn("week", F.date_trunc("week", "first_starred_at"))
    order = Window.partitionBy("week").orderBy(F.col("most_popular_repo_stars").desc(), F.col("developer_login").asc())
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "week", F.col("position").cast("long").alias("position"), "developer_login", "first_starred_at",
        "most_popular_repo", "most_popular_repo_stars", "top_languages",
    )


def star_count_drift(events: DataFrame) -> DataFrame:
    """Per repository and day, how far its reported star count moved away from the stars received.

    ``events`` are valid star deliveries with the ``reported_stars`` of their payload; those
    without a count are left out. Redeliveries change nothing.
    """
    events = events.where(F.col("reported_stars").isNotNull()).select(
        "delivery_id", "received_at", "repo_full_name", "action", "reported_stars"
    )
    days = first_deliveries(events).groupBy("repo_full_name", F.date_trunc("day", "received_at").alias("day")).agg(
        F.max(F.struct("received_at", "delivery_id", "reported_stars"))["reported_stars"].alias("reported_stars"),
        F.sum(F.when(F.col("action") == "created", 1).otherwise(-1)).alias("received_change"),
    )
    before = F.lag("reported_stars").over(Window.partitionBy("repo_full_name").orderBy("day"))
    changes = days.withColumn("reported_change", F.col("reported_stars") - before)
    return changes.withColumn("drift", F.col("reported_change") - F.col("received_change")).select(
        "repo_full_name", "day", "reported_stars", "received_change", "reported_change", "drift"
    )


def project_growth(listings: DataFrame) -> DataFrame:
    """Stars that each project gained between its first and its last listing.

    ``listings`` has a row per project and fetch. Projects seen at one time only are left out.
    """
    ends = listings.groupBy("repo_full_name").agg(
        F.min(F.struct("fetched_at", (-F.col("repo_stars")).alias("less_stars"))).alias("_first"),
        F.max(F.struct("fetched_at", "repo_stars")).alias("_last"),
    ).where("_first.fetched_at < _last.fetched_at")
    rows = ends.select(
        "repo_full_name", F.col("_first.fetched_at").alias("first_fetched_at"), F.col("_last.fetched_at").alias("last_fetched_at"),
        (-F.col("_first.less_stars")).alias("first_stars"), F.col("_last.repo_stars").alias("last_stars"),
    ).withColumn("growth", F.col("last_stars") - F.col("first_stars"))
    days = (F.unix_micros("last_fetched_at") - F.unix_micros("first_fetched_at")) / F.lit(86_400_000_000)
    return rows.withColumn("stars_per_day", F.col("growth") / days)
