"""Parse CSV text stored in a column.

Spark's CSV reader requires the same encoding, header line and column order for all files in a scan.
Report files differ in all three, so they are split into records and cells with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns never backtrack or recurse, so matching takes linear time and cannot overflow the stack.
_INSIDE_QUOTES = r'(?>[^"]*)(?:""(?>[^"]*))*+'
# A quote is only special at the start of a cell; elsewhere it is a literal character (12" wide).
_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?>[^,\r\n]*)'
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"
# On an unclosed quote, the last alternative consumes the remaining text and yields an empty record.
_RECORD = (
    rf"\G{_BLANK_LINES}(?![ \t]*+\z)(?:({_CELL}(?:,{_CELL})*+)(?=[\r\n]|\z)|(?s:.++))"
)


def split_records(text: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and dropping blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def has_unclosed_quote(records: Column) -> Column:
    """Given the output of ``split_records``, return whether the text ended inside a quoted cell."""
    return F.try_element_at(records, F.lit(-1)).eqNullSafe("")


def split_cells(record: Column) -> Column:
    """Split a record into cells, keeping the quotes so that ``unquote_sql`` only runs on cells that are used."""
    quoted_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CELL}),"), 1
    )
    return F.when(record.contains('"'), quoted_cells).otherwise(F.split(record, ","))


def unquote_sql(cell: str) -> str:
    """Build SQL that unquotes ``cell``, a SQL expression for one element returned by ``split_cells``."""
    unescaped = (
        f"""replace(regexp_extract({cell}, r'^"({_INSIDE_QUOTES})"', 1), '""', '"')"""
    )
    suffix = f"""regexp_replace({cell}, r'^"{_INSIDE_QUOTES}"', '')"""
    without_quotes = f"""replace({cell}, '"', '')"""
    return f"""
        CASE WHEN NOT startswith({cell}, '"') THEN {cell}
             WHEN octet_length({without_quotes}) + 2 = octet_length({cell}) THEN {without_quotes}
             ELSE concat({unescaped}, {suffix})
        END"""
