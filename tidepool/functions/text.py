"""Text predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line that holds nothing but these characters is not a record.
LINE_WHITE_SPACE = " \t\n\r\f\u000b"


def is_blank(col: Column) -> Column:
    """True when the text is NULL, empty or only white space (space, tab, LF, CR, FF, VT).

    A line that starts with '{' (almost every record) is decided by that
    character alone; only the others are trimmed.
    """
    return F.when(col.startswith("{"), F.lit(False)).otherwise(
        F.coalesce(F.btrim(col, F.lit(LINE_WHITE_SPACE)) == "", F.lit(True)))
