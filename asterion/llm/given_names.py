"""Given names by script and gender, by which persons are found and renamed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

_LATIN_F = """
Aaliyah Abigail Ada Adele Adelina Adriana Agata Agatha Agnes Agnieszka Aicha Aileen Aisha Alba Alejandra Aleksandra Alessandra Alessia Alex Alexa
Alexandra Alexis Alice Alicia Alina Aline Alison Allison Alma Alyssa Amalia Amanda Amber Amelia Amelie Amélie Amina Amira Amy Ana Anastasia Andrea
Angela Angelika Angelina Angélique Anika Anita Anja Anke Ann Anna Annabelle Anne Annegret Anneliese Annette Annie Annika Antje Antoinette Antonella
Antonia April Ariana Ariane Arianna Ashley Astrid Aubrey Audrey Aurora Aurélie Ava Ayşe Barbara Beata Beatrice Beatriz Becky Belinda Bernadette
Bernice Bertha Beth Bethany Betty Beverly Bianca Birgit Birgitta Blanca Bonnie Brenda Brianna Bridget Brigitta Brigitte Britta Brittany Brooke
Camila Camilla Camille Carina Carla Carmen Carol Carole Carolina Caroline Carolyn Carrie Cassandra Catarina Catherine Cathy Cecilia Celia Celine
Chantal Charlene Charlotte Chelsea Cheryl Chiara Chloe Chloé Christa Christel Christiane Christina Christine Cindy Clara Claire Clarissa Claudia
Clémence Colette Colleen Concepción Connie Constance Consuelo Cora Corinna Corinne Courtney Cristina Crystal Cynthia Céline Dagmar Daisy Dana
Daniela Daniella Danielle Daphne Darlene Dawn Deborah Debra Deepika Deirdre Delphine Denise Diana Diane Dolores Dominika Donna Dora Doris Dorota
Dorothea Dorothy Ebba Edith Edna Eileen Elaine Eleanor Elena Eleonora Elfriede Elif Elisa Elisabeth Elise Eliza Elizabeth Elke Ella Ellen Elodie
Eloise Elsa Elvira Emilia Emilie Emily Emine Emma Erica Erika Erin Esmeralda Esperanza Estelle Esther Ethel Eugenia Eva Eve Evelyn Ewa Faith Fatima
Fatma Federica Felicia Felicitas Fernanda Fiona Flora Florence Frances Francesca Francine Francisca Franziska Freya Frida Frieda Gabriela Gabriele
Gabrielle Gail Genevieve Geneviève Georgia Geraldine Gerda Gertrud Gertrude Gesine Ginger Giorgia Giovanna Gisela Gisèle Giulia Gladys Glenda Gloria
Grace Graciela Greta Gretchen Gudrun Guadalupe Gwendolyn Hailey Halina Hanna Hannah Hannelore Harriet Hatice Hazel Heather Hedwig Heidi Heike Helen
Helena Helene Helga Henrietta Henriette Hilda Hildegard Hélène Holly Hope Ida Ilona Ilse Imani Inés Inge Ingeborg Ingrid Irena Irene Irina Iris
Irma Irmgard Isabel Isabella Isabelle Isla Ivana Ivy Jacqueline Jade Jana Jane Janet Janice Janine Jasmin Jasmine Jean Jeanette Jeanne Jenna
Jennifer Jenny Jessica Jill Joan Joana Joann Joanna Joanne Jocelyn Johanna Josefa Josefina Josephine Joy Joyce Joëlle Juana Juanita Judith Judy
Julia Juliana Julie Juliet Juliette June Justine Jutta Kaitlyn Karen Karin Karina Karla Karolina Kasia Katarina Katarzyna Kate Katharina Katherine
Kathleen Kathryn Kathy Katie Katja Katrin Kavita Kayla Kelly Kerstin Khadija Kim Kimberly Kinga Kirsten Krista Kristen Kristin Kristina Krystyna
Lakshmi Lara Larissa Laura Lauren Laurence Lea Leah Leila Lena Leonie Leonor Lesley Leslie Leticia Lieselotte Lila Liliana Lillian Lily Lina Linda
Lindsay Lindsey Linnea Lisa Liselotte Liv Livia Lois Lola Loretta Lori Lorraine Louisa Louise Lourdes Lucia Luciana Lucie Lucille Lucy Lucía Ludmila
Luisa Luise Luz Lydia Lynn Léa Mabel Mackenzie Madeleine Madeline Madison Magdalena Maggie Magali Maja Malgorzata Małgorzata Manon Manuela Mara
Marcela Margaret Margarita Margarethe Margaux Margherita Margot Margret Marguerite Maria Mariam Mariana Marianne Marie Marina Marion Marisol Marjorie
Marlene Marta Martha Martina Martine Mary Maryam Mathilde Matilda Maud Maureen Maya Megan Mehwish Melanie Melinda Melissa Mercedes Meredith Mia
Michaela Michelle Mildred Milena Miranda Miriam Molly Mona Monica Monika Monique Muriel Myriam Mónica Nadia Nadine Nadège Nancy Naomi Natalia Natalie
Natascha Nathalie Neha Nicole Nina Noelle Nora Noémie Nuria Océane Odette Olga Olivia Ophelia Pamela Paola Patrice Patricia Paula Paulette Paulina
Pauline Payton Peggy Penelope Penny Petra Phyllis Pia Pilar Piper Pooja Priscilla Priya Rachel Ramona Raquel Rebecca Regina Regine Renata Renate
Renee Renée Rhonda Rita Roberta Robin Rocío Romy Rosa Rosalie Rosario Rose Roseanne Rosemarie Rosemary Roswitha Roxanne Ruby Ruth Sabine Sabrina
Sadie Sally Samantha Samira Sandra Sandrine Sandy Sara Sarah Savannah Scarlett Selina Serena Shannon Sharon Sheila Shelby Sherry Shirley Sibylle
Sierra Sigrid Silke Silvia Simone Siobhan Sofia Sofía Soledad Solveig Sonia Sonja Sophia Sophie Stacy Stefanie Stella Stephanie Stéphanie Sue
Summer Susan Susana Susanna Susanne Suzanne Svenja Svetlana Sybille Sydney Sylvia Sylvie Sylwia Tabitha Tamara Tammy Tanja Tanya Tara Tatiana Taylor
Teresa Tess Thea Theresa Therese Thérèse Tiffany Tina Tracy Trinity Trudy Ulrike Ursula Ute Valentina Valeria Valerie Valérie Vanessa Vera Verena
Verónica Veronica Veronika Veronique Victoria Viktoria Violet Virginia Virginie Vivian Viviane Véronique Waltraud Wanda Wendy Wiebke Wilhelmina
Xenia Ximena Yasmin Yolanda Yvette Yvonne Zainab Zeynep Zoe Zofia Zoé Élise Élodie Émilie Åsa
Branka Dragana Erzsébet Eszter Ilinca Ioana Ivona Jelena Katalin Ljiljana Lenka Milica Mirela Oksana Olena Snežana Věra Zdenka Zsófia Şebnem Žaneta
"""
_LATIN_M = """
Aaron Abdul Abdullah Abel Abraham Achim Adalbert Adam Adel Adolfo Adrian Adrien Agustín Ahmed Ahmet Alain Alan Albert Alberto Albrecht Alejandro
Aleksander Alessandro Alex Alexander Alexandre Alexis Alfonso Alfred Alfredo Ali Allan Allen Alois Alvaro Álvaro Amir Anders Andre Andrea Andreas
Andrew Andrzej André Andrés Andy Angelo Anthony Antoine Anton Antonio António Antti Aritz Armando Armin Arnaud Arne Arnold Arthur Artur Arturo
Arvind Ashok Augustin August Aurélien Austin Axel Baptiste Barry Bartosz Bastian Bastien Ben Benedikt Benito Benjamin Benoît Bernard Bernardo Bernd
Bernhard Bert Bertram Bertrand Bill Billy Björn Blake Bob Bobby Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Burkhard
Byron Caleb Calvin Cameron Carl Carlo Carlos Carsten Cecil Cedric Cesar Chad Charles Charlie Chase Chester Chris Christian Christoph Christophe
Christopher Claude Claudio Claus Clarence Clayton Clemens Cliff Clifford Clint Clyde Cody Colin Connor Conrad Corey Cornelius Craig Cristian Curt
Curtis César Cédric Dale Damian Damien Dan Daniel Danny Darius Darrell Darren Dave David Dean Deepak Dennis Derek Derrick Detlef Diego Dieter Dietmar
Dietrich Dimitri Dirk Dominic Dominik Dominique Don Donald Douglas Drew Duane Duncan Dustin Dwight Dylan Earl Eberhard Eckhard Eddie Edgar Edmund
Eduard Eduardo Edward Edwin Egon Eli Elias Elijah Elliot Elmar Emanuel Emil Emilio Emmanuel Emre Enrico Enrique Enzo Erhard Eric Erich Erik Ernest
Ernesto Ernst Erwin Esteban Ethan Étienne Eugen Eugene Evan Ewald Fabian Fabien Fabio Fatih Federico Felipe Felix Ferdinand Fernando Filip Filippo
Finn Florent Florian Francesco Francis Francisco Franco François Frank Franklin Franz Fred Frederic Frederick Frederik Fredrik Friedhelm Friedrich
Fritz Frédéric Félix Gabriel Gareth Garrett Gary Gaspard Gavin Geoffrey Georg George Georges Gerald Gerard Gerardo Gerd Gerhard Germán Gilbert
Gilberto Gilles Giorgio Giovanni Giuseppe Glen Glenn Gonzalo Gordon Graham Grant Greg Gregor Gregory Grzegorz Grégory Guido Guillaume Guillermo
Gunnar Gunther Gustav Gustavo Guy Gérard Günter Günther Hamza Hannes Hans Harald Hardy Harold Harry Hartmut Harvey Hassan Hasan Hector Heiko Heiner
Heinrich Heinz Helge Helmut Hendrik Henri Henrik Henry Herbert Heribert Herman Hermann Hervé Holger Horst Howard Hubert Hugh Hugo Humberto Hunter
Hussein Hüseyin Héctor Ian Ibrahim Ignacio Igor Ingo Isaac Isaiah Ismael Ivan Iván Jack Jackson Jacob Jacques Jaime Jake Jakob Jakub James Jamie Jan
Janusz Jared Jaroslav Jason Javier Jay Jean Jeff Jeffrey Jens Jeremiah Jeremy Jerome Jerry Jerzy Jesse Jesús Jim Jimmy Joachim Joaquín Jochen Joe Joel
Johan Johann Johannes John Johnny Jonas Jonathan Jordan Jorge Josef Joseph Joshua José João Juan Jules Julian Julien Julio Julius Justin Jérôme Jörg
Jürgen Kai Kamil Karl Karsten Keith Kemal Ken Kenneth Kevin Khalid Kim Kirk Klaus Klemens Knut Konrad Konstantin Krzysztof Kurt Kyle Lance Larry Lars
Laurence Laurent Lawrence Lech Lee Leif Leo Leon Leonard Leonardo Leonhard Leopold Leroy Leslie Lester Levi Lewis Liam Linus Lloyd Logan Lorenz
Lorenzo Lothar Lou Louis Loïc Luc Luca Lucas Lucien Ludovic Ludwig Luigi Luis Lukas Luke Luther Maciej Magnus Mahmoud Malcolm Manfred Manuel Marc
Marcel Marcelo Marcin Marco Marcos Marcus Marek Mario Marion Mark Marko Markus Marshall Martin Marvin Mason Massimo Mateo Mateusz Mathias Mathieu
Mats Matt Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Mehmet Melvin Micha Michael Michał Michel Miguel Mike Mikael Mikołaj
Milan Miles Milton Mirko Mitchell Mohamed Mohammad Mohammed Morris Moritz Moses Muhammad Murat Mustafa Nathan Nathaniel Neil Nelson Nicholas Nick
Nicola Nicolas Nicolás Niels Nigel Niklas Nikolai Nikolaus Nils Noah Noel Norbert Norman Olaf Ole Oliver Olivier Omar Orlando Oscar Oskar Osman Otto
Owen Pablo Paolo Pascal Patrice Patrick Patrik Paul Paulo Pavel Pawel Paweł Pedro Per Perry Peter Petr Phil Philip Philipp Philippe Phillip Pierre
Piotr Quentin Rafael Rafał Rahul Raimund Rainer Rajesh Ralf Ralph Ramón Randall Randy Raphael Raphaël Raul Ravi Ray Raymond Raúl Reginald Reiner
Reinhard Reinhold René Ricardo Richard Rick Ricky Robert Roberto Robin Rodney Rodrigo Rodolfo Roger Roland Rolf Roman Romain Ron Ronald Ronnie Roy
Ruben Rubén Rudolf Rudolph Rupert Russell Ryan Rémi Rüdiger Salvador Salvatore Sam Samir Samuel Sandro Sanjay Santiago Scott Sean Sebastian Sebastián
Sergei Sergio Serge Seth Shane Shannon Shaun Shawn Siegfried Sigmund Silvio Simon Spencer Stan Stanisław Stanley Stefan Stefano Steffen Stephan
Stephane Stephen Steve Steven Stuart Stéphane Sven Sébastien Tadeusz Taylor Ted Terence Terrence Terry Theo Theodor Theodore Thierry Thomas Thorsten
Thibault Thiago Tilo Tim Timo Timothy Tobias Todd Tom Tomas Tomasz Tommy Tomás Tony Torben Torsten Travis Trevor Tristan Troy Tyler Udo Ulf Ulrich
Umberto Uwe Valentin Vernon Vicente Victor Viktor Vijay Vikram Vincent Vincenzo Vladimir Volker Wade Waldemar Walter Warren Wayne Werner Wesley Wilfried
Wilhelm Will Willi William Willy Winfried Wojciech Wolf Wolfgang Xavier Yann Yannick Youssef Yusuf Yves Zachary Zbigniew Åke Éric Øyvind
Bogdan Dragan Dušan Ferenc Goran Gábor István Jiří János László Lukáš Mihai Miroslav Nikola Ondřej Radu Sándor Tomáš Václav Zdeněk Zoltán Łukasz Şükrü
"""
_CYRILLIC_F = """
Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Анжела Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Ева Евгения
Екатерина Елена Елизавета Жанна Женя Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария
Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Саша Светлана София Софья Тамара Татьяна Ульяна Юлия Яна
"""
_CYRILLIC_M = """
Александр Алексей Анатолий Андрей Антон Аркадий Артур Артём Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав
Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Женя Захар Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил
Никита Николай Олег Павел Пётр Роман Руслан Саша Святослав Семён Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав
"""

#: Names that are words, months or places as well; alone they name nobody.
ALSO_WORDS = frozenset(
    """
    Amber April August Aurora Austin Bill Blanca Brooke Carolina Chase Chelsea Christian Cliff Concepción Constance Consuelo Crystal Daisy Dale Dawn Dean
    Dolores Don Drew Earl Ernst Esperanza Eve Faith Flora Florence Frank Georgia Ginger Glen Gloria Grace Grant Guadalupe Guy Hardy Hazel Heather Holly Hope
    Hunter Iris Ivy Jade Jordan Joy June Lance Lily Lourdes Luz Madison Manon Mark Mason Mercedes Miles Orlando
    Penny Per Pilar Piper Ray Regina Rocío Roman Rosa Rosario Rose Ruby Salvador Sandy Santiago Savannah Scarlett Sierra Soledad Spencer Sue Summer
    Sydney Taylor Trinity Victoria Violet Virginia Wade Will Wolf Вера Герман Лев Любовь Надежда Роман София
    """.split()
)


def _by_gender(script: str, female: str, male: str) -> dict[tuple[str, str], list[str]]:
    f, m = dict.fromkeys(female.split()), dict.fromkeys(male.split())
    return {
        (script, "f"): [n for n in f if n not in m],
        (script, "m"): [n for n in m if n not in f],
        (script, "either"): [n for n in f if n in m],
    }


#: Given names by script and gender; every name is in one group only.
GIVEN_NAMES = _by_gender("latin", _LATIN_F, _LATIN_M) | _by_gender("cyrillic", _CYRILLIC_F, _CYRILLIC_M)


def with_names(more: Mapping[tuple[str, str], Iterable[str]]) -> dict[tuple[str, str], list[str]]:
    """:data:`GIVEN_NAMES` and ``more``; a name given again moves to its new group."""
    group_of = {n: group for names in (GIVEN_NAMES, more) for group, of_group in names.items() for n in of_group}
    groups: dict[tuple[str, str], list[str]] = {}
    for name, group in group_of.items():
        groups.setdefault(group, []).append(name)
    return groups
