"""Column expressions for parsing and encoding file paths in a log tree."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaves room under the usual 255-byte file name limit for Spark's partition directory escaping.
MAX_SEGMENT_LENGTH = 128


def below(path_col: str, root: str) -> Column:
    """Return the path relative to ``root``, or null if it is outside ``root``."""
    prefix = root.rstrip("/") + "/"
    return F.when(
        F.col(path_col).startswith(prefix), F.substr(path_col, F.lit(len(prefix) + 1))
    )


def model_from_path(path_col: str, root: str) -> Column:
    """Extract the model name from the first directory under ``root``, or null if there is none."""
    return F.nullif(
        F.regexp_extract(below(path_col, root), r"\A([^/]+)/", 1), F.lit("")
    )


def file_name(path_col: str) -> Column:
    return F.substring_index(path_col, "/", -1)


def encode_path_segment(name_col: str) -> Column:
    """Encode a name as a single path segment, leaving safe names unchanged.

    Unsafe characters are percent-encoded. Names that are empty or start with ``_`` or ``.`` get a tilde
    prefix so that file listings do not skip them. Long names are truncated and suffixed with their hash.
    """
    segment = F.regexp_replace(F.url_encode(name_col), r"\A(?=[_.]|\z)", "~")
    truncated = F.concat_ws(
        "~", F.left(segment, F.lit(MAX_SEGMENT_LENGTH // 2)), F.md5(name_col)
    )
    return F.when(F.length(segment) > MAX_SEGMENT_LENGTH, truncated).otherwise(segment)
