"""Column expressions that use only Spark's built-in functions."""

from pyspark.sql import Column

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, so that it may contain dots, hyphens or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
