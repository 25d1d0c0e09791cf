"""Column expressions for parsing URLs."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from starfold.llm.columns import ascii_lower

# Common multi-label public suffixes. Any top-level domain is also treated as a suffix.
COMPOUND_SUFFIXES = tuple(
    """ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn
    com.mx com.tr com.tw edu.au github.io gov.uk net.au org.au org.uk""".split()
)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Host and path are both empty if ``://`` is missing."""
    return regexp_extract(url, _HOST_PATH_PATTERN, 2)


def extract_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Extract the registered domain and public suffix, ignoring userinfo, port and trailing dot.

    An IP address is returned as the domain, with an empty suffix.
    """
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    suffix_pattern = "|".join([*map(re.escape, suffixes), r"[^.]*"])
    public_suffix = regexp_extract(hostname, rf"(?:\A|\.)({suffix_pattern})\z", 1)
    domain = call_function(
        "substring_index", hostname, lit("."), -_count_labels(public_suffix) - 1
    )
    is_ip = hostname.rlike(r"\A([0-9.]+\z|\[)")
    return when(is_ip, hostname).otherwise(domain), when(is_ip, "").otherwise(
        public_suffix
    )


def _count_labels(name: Column) -> Column:
    return size(split(name, r"\."))
