"""URL helpers."""

from pyspark.sql import Column, functions as F


def url_host(url: Column) -> Column:
    """Lower-cased host: the text after '://' up to the first '/', ':', '?'
    or '#'. Null when there is no '://' or the host is empty."""
    host = F.regexp_extract(url, r"://([^/:?#]*)", 1)
    return F.when(url.contains("://") & (host != ""), F.lower(host))
