"""Key expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def edge_id(src, dst) -> Column:
    """Lower-case hex MD5 of the UTF-8 text src || '||' || dst."""
    return F.md5(F.concat(F.col(src) if isinstance(src, str) else src,
                          F.lit("||"),
                          F.col(dst) if isinstance(dst, str) else dst))


def doc_id(message_id="message_id", file_path="file_path") -> Column:
    """Document id: the message id when non-empty, else the file path."""
    mid = F.col(message_id) if isinstance(message_id, str) else message_id
    fp = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.when(mid.isNotNull() & (mid != ""), mid).otherwise(fp)
