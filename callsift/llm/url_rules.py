"""URL matching against allow and block rules, using a sort-merge range join that broadcasts neither side.

Reversing a host's labels gives it a common prefix with all its subdomains, so each rule covers a key interval, and
any two intervals are either nested or disjoint. URLs and rules are range-partitioned into slices and sorted
together, then each slice is scanned once with a stack of the rules whose intervals contain the current key.
"""

import posixpath
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_SLICE = 20


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _canonical_host(host: Column) -> Column:
    """Strip the user info, port and trailing dots from a host."""
    return F.rtrim(
        F.regexp_replace(F.substring_index(host, "@", -1), r":\d*\z", ""), F.lit(".")
    )


def _canonical_path(path: str) -> str:
    """Normalize a path as a server would: percent-decode, make absolute, resolve empty, ``.`` and ``..`` segments."""
    decoded = unquote(path)
    resolved = posixpath.normpath("/" + decoded.lstrip("/"))
    return (
        resolved.rstrip("/") + "/" if decoded.endswith(("/", "/.", "/..")) else resolved
    )


def _reversed_host_key(host: Column) -> Column:
    """``org.example.www.`` for www.example.org."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _slice_bounds(keys: DataFrame, num_slices: int) -> list[str]:
    """Estimate the boundaries of evenly sized range partitions, sampling about 20 keys per partition."""
    fraction = min(_SAMPLES_PER_SLICE * num_slices / max(keys.count(), 1), 1.0)
    sample = sorted(key for (key,) in keys.sample(fraction, seed=0).collect())
    return (
        sorted({sample[len(sample) * i // num_slices] for i in range(1, num_slices)})
        if sample
        else []
    )


def _slice_index(key: Column, bounds: list[str]) -> Column:
    """Return the key's partition index: the number of bounds at or below it, found by binary search."""
    bounds_array = F.lit(bounds).cast("array<string>")
    strides = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, index + stride) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


class _HostRules:
    """The rules for a single host, indexed by path prefix."""

    def __init__(self, key: str, host: str) -> None:
        self.key, self.host = key, host
        self.verdicts: dict[str, str] = {}
        self.lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for prefix in {path[:length] for length in self.lengths} & self.verdicts.keys():
            yield self.host + prefix, self.verdicts[prefix]


def _match_sorted_rules(
    batches: Iterable[pa.RecordBatch], canonical: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each page in a sorted partition with its longest matching rule. Rows that have a verdict are rules."""
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                lookup_path = _canonical_path(path) if canonical and stack else path
                matches = (
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting(lookup_path)
                )
                rule, verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, None)
                )
                rules.append(rule)
                verdicts.append(verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
        pages = batch.filter(batch["verdict"].is_null()).select(
            ["page", "host", "path"]
        )
        yield pages.append_column("rule", pa.array(rules, pa.string())).append_column(
            "verdict", pa.array(verdicts, pa.string())
        )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, canonical: bool = False
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs
    from there to ``?`` or ``#``. A rule has a ``host``, a ``path`` and a ``verdict``, and matches URLs on that host
    or its subdomains whose path starts with the rule's path. The longest rule wins, with ties going to the longer
    host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    With ``canonical``, URLs are normalized before matching: ``http://me@a.net.:80/x/../%65n/`` is treated as
    ``a.net/en/``, and an empty path as ``/``. Rules must already be in canonical form. This does not affect the
    ``host`` and ``path`` output columns.

    A URL that is null or lacks ``://`` has an empty host and path. Rules without a host or verdict are ignored, a
    null rule path matches every path, and block wins when two rules differ only in verdict. All pages are kept,
    including duplicates, and empty input returns an empty result. Every page column goes through the shuffle, so
    select only the ones you need first.
    """
    url = F.coalesce("url", F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("page"), host.alias("host"), path.alias("path")
    )
    # Salt the key to spread a hot host across partitions. The salt has no dot, so a page stays in the same intervals.
    salt = F.hex(F.xxhash64(F.col("page").cast("string")))
    lookup_host = _canonical_host(F.col("host")) if canonical else F.col("host")
    keyed_pages = parsed.withColumn(
        "key", F.concat(_reversed_host_key(lookup_host), salt)
    )

    intervals = (
        rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .groupBy(
            _lower_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", _reversed_host_key(F.col("host")))
    )
    bounds = _slice_bounds(
        keyed_pages.select("key").union(intervals.select("key")),
        get_shuffle_partitions(pages.sparkSession),
    )
    # "/" follows "." in ASCII, so replacing the trailing dot gives the upper bound of the key's interval.
    first_slice, last_slice = (
        _slice_index(key, bounds)
        for key in (F.col("key"), F.regexp_replace("key", r"\.\z", "/"))
    )
    sliced = keyed_pages.withColumn("slice", first_slice).unionByName(
        intervals.withColumn("slice", F.explode(F.sequence(first_slice, last_slice))),
        allowMissingColumns=True,
    )

    output_schema = StructType(
        [sliced.schema[name] for name in ("page", "host", "path")]
    )
    return (
        sliced.repartitionById(len(bounds) + 1, "slice")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_match_sorted_rules, canonical=canonical),
            output_schema.add("rule", "string").add("verdict", "string"),
        )
        .select(
            "page.*",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", F.lit(default)).alias("verdict"),
        )
    )
