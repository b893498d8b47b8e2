"""Judge URLs against a list of host and path rules with a cascade of Bloom filters.

A URL's candidate keys are its host and parent domains, each with the beginnings of its
path. The first filter holds the listed keys. The second holds those other keys of the
corpus that pass the first by mistake, the third the listed keys that pass the second,
and so on until no mistake is left. Over the corpus's own keys the answer is exact, and
no URL is joined with the list.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.llm.line_dedup import ascii_lower
from flowtriage.session import stored
from flowtriage.sources.tables import read_table

#: Host and path beginning, and whether such pages may be used.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
         "com/de/": "block"}
HASHES = 5
#: Share of other keys that may pass a filter. Each level's keys are about this share of those two levels up.
ERROR_RATE = 0.02
MOST_LEVELS = 40


def _slot(key: Column, level: int, n: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), F.lit(n), key), F.lit(bits))


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its number of bits, and the bits as comma-separated 64-bit words."""

    bits: int
    words: str

    def has(self, key: Column, level: int) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded to a constant
        found = F.lit(True)
        for n in range(HASHES):
            slot = _slot(key, level, n, self.bits)
            found &= F.getbit(F.get(words, F.shiftright(slot, 6).cast("int")), (slot % 64).cast("int")) == 1
        return found


def bloom(keys: DataFrame, level: int) -> Level | None:
    """A filter over the column ``key``; None if there are no keys."""
    n = keys.count()
    if not n:
        return None
    bits = 64 * ceil(max(n, 8) * -log(ERROR_RATE) / log(2)**2 / 64)
    slots = keys.select(F.explode(F.array(*[_slot(F.col("key"), level, i, bits) for i in range(HASHES)])).alias("slot"))
    words = {r["word"]: r["bits"] for r in slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).collect()}
    return Level(bits, ",".join(str(words.get(i, 0)) for i in range(bits // 64)))


def cascade(listed: DataFrame, others: DataFrame) -> list[Level]:
    """Filters that tell the keys ``listed`` from ``others`` (both: a column ``key``, no key in both).

    The driver holds about 10 bits for each listed key, and as many for those of
    ``others`` that pass by mistake.
    """
    levels: list[Level] = []
    inside, outside = listed, others
    while (level := bloom(inside, len(levels))) is not None:
        if len(levels) == MOST_LEVELS:
            raise ValueError("the listed keys and the others overlap")
        wrong = stored(outside.filter(level.has(F.col("key"), len(levels))), "url-keys")
        levels.append(level)
        inside, outside = wrong, inside
    return levels


def passes(levels: list[Level], key: Column) -> Column:
    """Whether ``key`` is listed. Exact for every key that the cascade was built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):  # the first filter that lacks the key decides
        answer = F.when(~levels[i].has(key, i), F.lit(i % 2 == 1)).otherwise(answer)
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def candidate_keys(host: Column, path: Column, path_lengths: Iterable[int], most_labels: int) -> Column:
    """The keys a rule for this URL could have, longest first, if no rule's host has more than ``most_labels`` labels."""
    labels = F.split(F.substring_index(host, ".", -most_labels), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.char_length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths, reverse=True)])
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    longest = F.transform(F.array_distinct(F.filter(keys, lambda k: k.isNotNull())),
                          lambda k: F.struct((-F.char_length(k)).alias("order"), k.alias("key")))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.sort_array(longest).getField("key"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """The input ``row``, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has a ``key`` (host, then the beginning of the path with its slash) and a
    ``verdict`` (allow or block) in each row; block wins where a key has both, and keys
    without a slash or verdict don't count. The table may be long: only its filters' bits,
    about 10 a rule, and the few lengths that keys have pass through the driver.

    A rule fits its host and all subdomains if the path starts with the rule's. URLs that
    no rule fits, null ones included, get ``default`` and a null rule. Repeated rows get
    the same verdict, columns named like the added ones stay in ``row``, URLs of any length
    are judged whole, and an empty table stays empty.
    """
    host, path = split_url(F.col(url_col))
    names = stored(rules.filter("contains(key, '/') and verdict is not null").groupBy("key").agg(F.max("verdict").alias("verdict")), "url-rules")
    of_host = F.size(F.split(F.substring_index("key", "/", 1), r"\.")).alias("labels")
    of_path = (F.char_length("key") - F.instr("key", "/") + 1).alias("length")
    shapes = names.select(of_host, of_path).groupBy("length").agg(F.max("labels").alias("labels")).collect()
    lengths, most_labels = {r["length"] for r in shapes}, max((r["labels"] for r in shapes), default=1)
    urls = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths, most_labels))
    known = stored(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    listed = cascade(names.select("key"), known.join(names, "key", "left_anti"))
    blocked = cascade(names.filter("verdict = 'block'").select("key"), names.filter("verdict <> 'block'").select("key"))
    rule = F.get(F.filter("keys", lambda key: passes(listed, key)), F.lit(0))
    return (keyed.withColumn("rule", rule).drop("keys").withColumn("verdict", F.when(
        F.col("rule").isNull(), F.lit(default)).when(passes(blocked, F.col("rule")), "block").otherwise("allow")))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(RULES.items()), "key string, verdict string")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
