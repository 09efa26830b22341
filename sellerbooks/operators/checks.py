"""Data quality checks that fail a job before it publishes incorrect results."""


class RowCountError(RuntimeError):
    """Raised when a step that must preserve the row count drops or adds rows."""


def require_same_count(step: str, input_count: int, output_count: int) -> None:
    """Raise ``RowCountError`` if the input and output row counts of ``step`` differ."""
    if input_count != output_count:
        raise RowCountError(f"{step} turned {input_count} rows into {output_count}")
