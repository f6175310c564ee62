"""Pure DataFrame transformations; each works on a batch or a streaming DataFrame
unless its docstring says it needs the whole input (windows, gap filling)."""
