"""Access-log structuring: raw lines to the typed request table.

Both parsers are projections of built-in regular-expression functions, so
they run map-side inside code generation, keep one output row per input
line, and let column pruning drop any field a report does not read.  The
strict parser matches each line once and cuts all seven fields from that
one match; the lenient parser runs one independent search per field.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions.text import integer_or_null, recode
from civitas.functions.timefmt import log_timestamp

# Strict Common Log Format grammar, one anchored pattern for the whole line.
# Groups: 1 host, 2 time text, 3 method, 4 resource, 5 protocol, 6 status, 7 size.
STRICT_LOG_PATTERN = r'^(\S+) \S+ \S+ \[([\w:/]+)\s[\-]\d{4}\] "(\S+) (\S+) (\w+/\S*)" (\d{3}) (\S+)\z'

# Combined Log Format: a strict line, alone or followed by a quoted referrer and a
# quoted user agent.  Inside quotes a backslash pairs with the next character.
_QUOTED = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
COMBINED_LOG_PATTERN = STRICT_LOG_PATTERN.removesuffix(r"\z") + rf"( {_QUOTED} {_QUOTED})?\z"

# Lenient grammar: one independent search per field, each taking its leftmost match.
LENIENT_HOST_PATTERN = r"^(\S+) "
LENIENT_TIME_PATTERN = r"\[([\w:/]+)\s[\-]\d{4}\]"
LENIENT_METHOD_PATTERN = r'"(\S+) '
LENIENT_RESOURCE_PATTERN = r'"\S+ (\S+)'
# The protocol is the leftmost token ending in a quote that a space follows.  A
# match can only start where a token starts, so the search is anchored there
# with a look-behind; that gives the same match as the bare `(\S*)" ` search
# without retrying every position inside long tokens.
LENIENT_PROTOCOL_PATTERN = r'(?<!\S)(\S*)" '
LENIENT_STATUS_PATTERN = r" (\d{3}) "
LENIENT_SIZE_PATTERN = r" (\S+)\z"

# Label given to the method and protocol of lines that fail the strict grammar.
UNKNOWN = "Unknown"
# Protocol spellings corrected by the strict parser.
PROTOCOL_RECODES = {"HTTP/V1.0": "HTTP/1.0"}

PARSED_FIELDS = ("host", "timestamp", "method", "resource", "protocol", "status", "size")


def strict_match(value: Column | str = "value") -> Column:
    """True when the whole line satisfies the strict grammar."""
    v = F.col(value) if isinstance(value, str) else value
    return v.rlike(STRICT_LOG_PATTERN)


# The seven strict-grammar groups joined by single spaces; no group can hold a space.
_JOINED_GROUPS = "$1 $2 $3 $4 $5 $6 $7"
_metric_ids = itertools.count(1)


def parse_log_strict(lines: DataFrame, value: str = "value", metrics: str | None = None) -> DataFrame:
    """Parse lines with the strict grammar, keeping every line.

    The other columns of ``lines`` (for instance the file and line number)
    come first, then the seven fields.  A line that fails the grammar gives
    host and resource ``''``, method and protocol ``'Unknown'``, and NULL
    status, size and timestamp.  Protocol ``HTTP/V1.0`` becomes ``HTTP/1.0``.
    A well-formed line whose date does not exist keeps its fields with a
    NULL timestamp.

    Each line is matched once: a single rewrite of the line both tests the
    grammar and cuts out the groups, however many fields a report reads.
    The match step is observed as named metrics ``metrics`` (lines and
    failed lines, readable from the query's observed metrics); the
    observation point also keeps filters on parsed fields from being copied
    back into the match step.
    """
    keys = [c for c in lines.columns if c != value]
    return _match(lines, value, STRICT_LOG_PATTERN, _JOINED_GROUPS, metrics).select(*keys, *_request_fields())


def parse_log_combined(lines: DataFrame, value: str = "value", metrics: str | None = None) -> DataFrame:
    """Parse lines that may also carry a referrer and a user agent.

    The first part of a line gives the seven fields of
    :func:`parse_log_strict`.  ``referrer`` and ``user_agent`` come as written
    between their quotes, backslashes kept; NULL stands for ``-``, for lines
    without the two and for lines that fail the grammar.
    """
    keys = [c for c in lines.columns if c != value]
    quoted = F.get("__g", F.lit(len(PARSED_FIELDS)))
    both = f"^({_QUOTED}) ({_QUOTED})$"

    def unquoted(group: int) -> Column:
        text = F.regexp_extract(quoted, both, group)
        return F.nullif(F.substring(text, F.lit(2), F.length(text) - 2), F.lit("-"))

    return _match(lines, value, COMBINED_LOG_PATTERN, _JOINED_GROUPS + "$8", metrics).select(
        *keys, *_request_fields(), unquoted(1).alias("referrer"), unquoted(2).alias("user_agent"))


def _match(lines: DataFrame, value: str, pattern: str, groups: str, metrics: str | None) -> DataFrame:
    """Cut each line into the array ``__g`` of its groups, NULL where it fails ``pattern``.

    The pattern has the whole line as its other choice: a line that fails is
    rewritten with empty groups, so one regular-expression run both tests the
    line and cuts out its fields (a matched host is never empty).
    """
    keys = [c for c in lines.columns if c != value]
    joined = F.regexp_replace(F.col(value), f"(?s)(?:{pattern})|^.*$", groups)
    matched = lines.select(*keys, F.split(joined, " ", len(PARSED_FIELDS) + 1).alias("__c"))
    matched = matched.select(*keys, F.when(F.col("__c")[0] != "", F.col("__c")).alias("__g"))
    name = metrics or f"strict_log_parse_{next(_metric_ids)}"
    return matched.observe(name, F.count(F.lit(1)).alias("lines"),
                           F.count_if(F.col("__g").isNull()).alias("failed"))


def _request_fields() -> list[Column]:
    """The seven request columns from the groups in ``__g``."""
    g = F.col("__g")
    ok = g.isNotNull()
    return [
        F.when(ok, g.getItem(0)).otherwise(F.lit("")).alias("host"),
        F.when(ok, log_timestamp(g.getItem(1))).alias("timestamp"),
        F.when(ok, g.getItem(2)).otherwise(F.lit(UNKNOWN)).alias("method"),
        F.when(ok, g.getItem(3)).otherwise(F.lit("")).alias("resource"),
        F.when(ok, recode(g.getItem(4), PROTOCOL_RECODES)).otherwise(F.lit(UNKNOWN)).alias("protocol"),
        g.getItem(5).try_cast("int").alias("status"),
        integer_or_null(g.getItem(6), "bigint").alias("size"),
    ]


def parse_log_lenient(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse lines field by field, so damaged lines keep what they can.

    Each field is the leftmost match of its own pattern, or ``''``.  There is
    no ``'Unknown'`` label and no protocol recode; status and size are NULL
    unless they are integers, and the timestamp is NULL unless the time text
    names a real date.
    """
    v = F.col(value)
    keys = [c for c in lines.columns if c != value]
    return lines.select(
        *keys,
        F.regexp_extract(v, LENIENT_HOST_PATTERN, 1).alias("host"),
        log_timestamp(F.regexp_extract(v, LENIENT_TIME_PATTERN, 1)).alias("timestamp"),
        F.regexp_extract(v, LENIENT_METHOD_PATTERN, 1).alias("method"),
        F.regexp_extract(v, LENIENT_RESOURCE_PATTERN, 1).alias("resource"),
        F.regexp_extract(v, LENIENT_PROTOCOL_PATTERN, 1).alias("protocol"),
        F.regexp_extract(v, LENIENT_STATUS_PATTERN, 1).try_cast("int").alias("status"),
        integer_or_null(F.regexp_extract(v, LENIENT_SIZE_PATTERN, 1), "bigint").alias("size"),
    )


def strict_failures(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that do not satisfy the strict grammar, unchanged."""
    return lines.filter(~strict_match(value))
