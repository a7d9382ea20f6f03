"""Allow or block URLs using site rules and a URL blocklist. Built-in functions only.

The rule set is small and compiles to a single expression. The blocklist can be any size: only its blocked Bloom filter
is broadcast, and only rows flagged as possible matches are shuffled for an exact hash join against the blocklist.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from wearline.llm.rows import column, look_up, unpack_row, pack_row
from wearline.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = "utm_[a-z_]+|gclid|fbclid|msclkid|mc_cid|mc_eid"

# A block is one cache line of eight 64-bit words; an entry sets one bit per word. False positive rate: about 0.1%.
BLOCK_WORDS = 8
ENTRIES_PER_BLOCK = 32

# Caps the broadcast bitset at 64 MB. Larger blocklists raise the false positive rate, sending more rows to the join.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` columns.

    The longest matching rule determines the verdict; ties go to the longer host, then to block rules. If no rule
    matches, ``rule`` is null and the URL is blocked if its canonical form matches that of a ``blocklist`` entry, and
    allowed otherwise. A URL that is null or lacks ``://`` has an empty host and path. Each input row produces exactly
    one output row, regardless of URL length or duplicates on either side. Null or empty blocklist entries never match,
    and either input may be empty.
    """
    entries = (
        blocklist.select(canonical_url(column(url_col)).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    entries = materialize(entries.withColumn("listed", lit(True)), "listed-urls")
    n_blocks = min(max_blocks, entries.count() // ENTRIES_PER_BLOCK + 1)
    bloom_filter = materialize(build_bloom_filter(entries, n_blocks), "bloom-filter")

    url = column(url_col)
    parsed = pages.select(
        pack_row(),
        _lower_ascii(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))).alias(
            "host"
        ),
        coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit("")).alias("path"),
        # Wrap in a generator so the optimizer does not inline this large expression into every dependent filter.
        explode(array(canonical_url(url))).alias("canonical_url"),
    )
    probed = probe_bloom_filter(parsed, bloom_filter, n_blocks)
    joined = look_up(
        probed.filter("possible"), entries.hint("shuffle_hash"), "canonical_url", "left"
    )
    checked = joined.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    ).fillna(False, ["listed"])

    verdict = coalesce("best.verdict", when(col("listed"), BLOCK).otherwise(ALLOW))
    evaluated = checked.withColumn("best", _match_best_rule(rules)).withColumns(
        {"rule": col("best.name"), "verdict": verdict}
    )
    return unpack_row(
        evaluated, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def build_bloom_filter(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over ``canonical_url``, with one ``(block, words)`` row per non-empty block."""
    words = ", ".join(
        f"bit_or({_bit_mask_sql(word_index)})" for word_index in range(BLOCK_WORDS)
    )
    return (
        _with_bloom_hashes(entries, n_blocks)
        .groupBy("block")
        .agg(expr(f"array({words})").alias("words"))
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add a ``possible`` column that is false only if the row's ``canonical_url`` is definitely not in the filter."""
    all_bits_set = " AND ".join(
        f"(words[{word_index}] & {_bit_mask_sql(word_index)}) != 0"
        for word_index in range(BLOCK_WORDS)
    )
    joined = _with_bloom_hashes(df, n_blocks).join(
        broadcast(bloom_filter), "block", "left"
    )
    return joined.select(
        *df.columns, expr(f"coalesce({all_bits_set}, false)").alias("possible")
    )


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL to ``host/path?query``, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment and tracking parameters. Lowercases the host,
    resolves empty and dot segments, decodes unnecessary percent escapes and sorts the query parameters.
    """
    schemeless_url = regexp_replace(
        btrim(url, lit(string.whitespace)), "^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//", ""
    )
    authority = _lower_ascii(
        substring_index(regexp_extract(schemeless_url, "^[^/?#]*", 0), "@", -1)
    )
    host = regexp_replace(authority, r"^www\.|\.?(?::(?:80|443)?)?\z", "")
    path = _resolve_dot_segments(
        split(
            _normalize_escapes(regexp_extract(schemeless_url, "^[^/?#]*([^?#]*)", 1)),
            "/",
        )
    )
    params = split(
        _normalize_escapes(regexp_extract(schemeless_url, r"^[^?#]*+\?([^#]*)", 1)), "&"
    )
    filtered_params = F.filter(
        params,
        lambda pair: (pair != "")
        & ~pair.rlike(f"(?i)^(?:{TRACKING_PARAMETERS})(?:=|$)"),
    )
    query = regexp_replace(
        array_join(sort_array(filtered_params), "&"), "(?s)^(?=.)", "?"
    )
    return concat(nullif(host, lit("")), lit("/"), array_join(path, "/"), query)


def _with_bloom_hashes(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(canonical_url), {n_blocks}) AS block",
        "xxhash64(xxhash64(canonical_url)) AS picks",
    )


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftrightunsigned(picks, {6 * word_index}) & 63))"


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    best_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    ):
        domain = _lower_ascii(lit(f".{rule.host}"))
        matches = concat(lit("."), host).endswith(domain) & path.startswith(rule.path)
        best_rule = best_rule.when(
            matches,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
    return best_rule


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and ``-._~``) and uppercase all other escapes."""

    def normalize_part(part: Column, index: Column) -> Column:
        code = upper(left(part, lit(2)))
        rest = substr(part, lit(3))
        return (
            when(index == 0, part)
            .when(
                code.rlike("^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"),
                concat(unhex(code), rest),
            )
            .when(code.rlike("^[0-9A-F]{2}"), concat(lit("%"), code, rest))
            .otherwise(concat(lit("%"), part))
        )

    return array_join(transform(split(text, "%"), normalize_part), "")


def _resolve_dot_segments(segments: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    def resolve(filtered_segments: Column) -> Column:
        resolved = aggregate(
            filtered_segments, array().cast("array<string>"), apply_segment
        )
        return when(array_contains(filtered_segments, ".."), resolved).otherwise(
            filtered_segments
        )

    return transform(
        array(F.filter(segments, lambda segment: ~segment.isin("", "."))), resolve
    )[0]
