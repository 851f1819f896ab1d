"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

The first filter holds the listed keys. It also lets some unlisted keys of the corpus pass;
exactly those go into the second filter, the listed keys that the second one catches by
mistake go into the third, and so on until no mistake is left. For every key that occurs in
the corpus the cascade then answers exactly, and a page needs no join: each filter is one
array of bits, sized by the rules and not by the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

BITS_PER_KEY = 10
HASHES = 7

# Rules of the page filter: what a host with all its subdomains may have under a path.
PAGE_RULES = """
    SELECT * FROM VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
    AS rules(action, host, path)
"""

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased, else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end, else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Keys of all rules that would fit a URL, the longest first.

    ``shapes`` are the numbers of host labels and path characters that rules have.
    """
    keys = [F.when(F.length(path) >= n, F.struct(
        (-F.length(part) - n).alias("order"), (-F.length(part)).alias("host"),
        F.concat(part, F.substring(path, 1, n)).alias("key")))
        for labels, n in shapes for part in [F.substring_index(host, ".", -labels)]]
    return F.array_distinct(F.array_sort(F.array_compact(F.array(*keys))))["key"]


def bit_positions(key: Column, level: int, bits: int) -> Column:
    h = F.xxhash64(F.lit(level), key)
    low, high = h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32).bitwiseOR(1)
    return F.array(*[(low + i * high) % bits for i in range(HASHES)])


class Cascade:
    """Filters that tell listed keys from all other keys of a corpus."""

    def __init__(self, name: str, listed: DataFrame, universe: DataFrame) -> None:
        """``listed`` and ``universe`` have a column ``key``; repeated and null keys don't matter."""
        self.name, self.levels = name, []
        listed = listed.select("key").where("key is not null").distinct()
        inside, outside = listed, universe.select("key").where("key is not null")
        while size := inside.count():
            self._add(inside, size)
            level = len(self.levels) - 1
            outside = self.attach(outside, level).where(self._passes(F.col("key"), level)).select("key").distinct()
            if level == 0:
                outside = outside.join(listed, "key", "left_anti")
            inside, outside = outside.checkpoint(), inside

    def _add(self, keys: DataFrame, size: int) -> None:
        words = -(-size * BITS_PER_KEY // 64)
        bit = keys.select(F.explode(bit_positions(F.col("key"), len(self.levels), 64 * words)).alias("p"))
        one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("p") % 64).cast("int"))
        filled = bit.groupBy(F.floor(F.col("p") / 64).alias("id")).agg(F.bit_or(one).alias("word"))
        grid = keys.sparkSession.range(words).join(filled, "id", "left").select("id", F.coalesce("word", F.lit(0)).alias("word"))
        row = grid.agg(F.array_sort(F.collect_list(F.struct("id", "word")))["word"].alias("bits"))
        self.levels.append((64 * words, row.checkpoint()))

    def attach(self, df: DataFrame, level: int | None = None) -> DataFrame:
        """Add the filters, one array each, as columns that :meth:`has` reads."""
        wanted = range(len(self.levels)) if level is None else [level]
        return df.select("*", *[self.levels[i][1].scalar().alias(f"{self.name}_{i}") for i in wanted])

    def _passes(self, key: Column, level: int) -> Column:
        words = F.col(f"{self.name}_{level}")
        return F.forall(bit_positions(key, level, self.levels[level][0]), lambda p: F.call_function(
            "shiftright", F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")).bitwiseAND(1) == 1)

    def has(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: the first filter that rejects it decides."""
        found = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            found = F.when(self._passes(key, level), found).otherwise(level % 2 == 1)
        return found


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` have an ``action`` (allow or block), a ``host``, which stands for all its
    subdomains too, and the start of a ``path``. The longest rule that fits decides, of
    equally long ones that with the longer host; a rule in both lists blocks. Without a rule
    ``rule`` is null and the page allowed. Null and malformed URLs have an empty host and path.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    keyed = rules.select("action", F.concat("host", "path").alias("key"))
    shapes = [tuple(r) for r in rules.where("host is not null and path is not null").select(
        F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()]
    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not shapes:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = rule_keys(F.col("host"), F.col("path"), sorted(shapes))
    listed = Cascade("listed_keys", keyed, parts.select(F.explode(keys).alias("key")))
    blocked = Cascade("blocked_keys", keyed.where("action = 'block'"), keyed)
    ruled = blocked.attach(listed.attach(parts)).withColumn("rule", F.get(F.filter(keys, listed.has), 0))
    verdict = F.when(F.col("rule").isNotNull() & blocked.has(F.col("rule")), "block").otherwise("allow")
    return ruled.select(*parts.drop("rule", "verdict").columns, "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.sql(PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")


# The same by plain comparison with each rule.
PAGE_VERDICTS_SQL = r"""
    WITH rules(action, rhost, rpath) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
    parts AS (
        SELECT page_id,
            coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
            coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
        FROM pages),
    best AS (
        SELECT page_id, arg_max(rhost || rpath, length(rhost || rpath)) AS rule, arg_max(action, length(rhost || rpath)) AS action
        FROM parts JOIN rules ON (host = rhost OR ends_with(host, '.' || rhost)) AND starts_with(path, rpath)
        GROUP BY page_id)
    SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict FROM parts LEFT JOIN best USING (page_id)
"""
