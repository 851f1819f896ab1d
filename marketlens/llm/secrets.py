"""Finds credentials in documents and tells them from harmless strings of the same look.

A pattern finds all candidates: whatever is assigned to a word such as password, logins in
addresses, private-key blocks, signed web tokens, and long keys anywhere. A random forest then
judges each by its length, how its characters alternate, how much of it is made of dictionary
words, whether it begins as a service's keys do, whether it sits in a path or address, and the
words next to it. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import store_once

SECRET_FROM = 0.5
MASK = "[secret removed]"

# Words that show up in identifiers, file names and placeholders.
DICTIONARY = ("account address app article asset build cache card change client commit config data default demo device "
              "docs download example file font host html http image index item library list local mail main model module name "
              "number object order package page part path phone photo post product public release report sample script section "
              "server session source static style system table test theme thumb time title update upload user value version video").split()
SECRET_WORDS = "token|secret|password|passwd|pwd|credential|api[_ -]?key|access[_ -]?key|private[_ -]?key|auth|bearer"
# Whatever is assigned to a secret word, up to the closing quote or else to white space.
_NAMED = rf"(?<=(?i:{SECRET_WORDS})(?:[_-]\w{{1,16}})?[\"']?\s{{0,3}}[=:]{{1,2}}\s{{0,3}}"
ASSIGNED = (rf"(?<=[=:]\s{{0,3}}\"){_NAMED}\")[^\"\r\n]+(?=\")|(?<=[=:]\s{{0,3}}'){_NAMED}')[^'\r\n]+(?=')"
            rf"|(?<=[=:]\s{{0,3}})(?![\s=:\"']){_NAMED})[^\s\"'<>]*[^\s\"'<>,;]")
# The password of user:password@host in an address.
LOGIN = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/\"'<>]+(?=@)"
# A run of 16 characters or more that keys are made of, with a digit among them; = only ends it.
LONG_KEY = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}(?:={1,2}(?![A-Za-z0-9_+/=\"'-]))?"
# A private key from its first to its last line, also with line breaks written as \n.
KEY_BLOCK = r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----[A-Za-z0-9+/=:,.()\s\\-]*?-----END [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
# A signed web token: three parts with dots between, the first of which is encoded JSON.
WEB_TOKEN = r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
CANDIDATE = f"{KEY_BLOCK}|{ASSIGNED}|{LOGIN}|{WEB_TOKEN}|{LONG_KEY}"
# How keys begin that services mark as theirs, so that they are known without a name beside them.
ISSUED = "AKIA|ASIA|gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|[rs]k_live_|AIza|npm_|hf_|eyJ|-----BEGIN "
# Secrets of this length are masked wherever they stand in a text, shorter ones only where they were found.
UNMISTAKABLE = 16
HARMLESS_WORDS = "sha1|sha256|md5|digest|checksum|commit|revision|uuid|guid|id|card|phone|tel|isbn|order|invoice|build|etag"

FEATURES = {
    "length": "least(length(candidate), 200)",
    "transitions": "length(regexp_replace(candidate, '[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+', 'x')) / length(candidate)",
    "dictionary": f"1 - length(regexp_replace(lower(candidate), '{'|'.join(sorted(DICTIONARY, key=len, reverse=True))}', '')) / length(candidate)",
    "digits": "length(regexp_replace(candidate, '[^0-9]', '')) / length(candidate)",
    "variety": "size(array_distinct(split(candidate, ''))) / least(length(candidate), 64)",
    "path": "double(candidate rlike '/.*/' or before rlike '[/@.]$' or after rlike '^[/@.][A-Za-z0-9]')",
    "assigned": "double(before rlike '[=:]\\\\s*[\"\\']?$')",
    "quoted": "double(before rlike '[\"\\']$')",
    "login": "double(before rlike '://[^\\\\s/:@]*:$' and after rlike '^@')",
    "issued": f"double(candidate rlike '^({ISSUED})')",
    "letters": "double(candidate rlike '^[A-Za-z]+$')",
    "sentence": "double(candidate rlike '^[A-Za-z]+$' and before rlike '\\\\s$' and after rlike '^[.,;:]? +[A-Za-z]')",
    "placeholder": "double(candidate rlike '^[$<{%*(]|[(\\\\[].*[)\\\\]]|^(?i:none|null|true|false|str|string|required|optional)$')",
    "secret_word": f"double(before rlike '(?i)({SECRET_WORDS})[^A-Za-z0-9]{{0,6}}$')",
    "harmless_word": f"double(before rlike '(?i)(?<![A-Za-z])({HARMLESS_WORDS})[^A-Za-z0-9]{{0,6}}$')",
}


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: its text's columns, place (``start``), itself and what stands around it.

    Null texts and texts without candidates give no rows.
    """
    pattern = F.lit(CANDIDATE)
    found = docs.where(F.col("text").rlike(CANDIDATE)).withColumns({
        "row": F.monotonically_increasing_id(), "found": F.regexp_extract_all("text", pattern, F.lit(0)),
        "between": F.split("text", CANDIDATE, -1)}).drop("text")
    each = found.select("*", F.posexplode("found").alias("n", "candidate")).withColumns({
        "gap": F.get("between", F.col("n")), "after": F.substring(F.get("between", F.col("n") + 1), 1, 40)})
    each = each.withColumn("before", F.expr("right(gap, 60)")).withColumn("gap", F.length("gap")).drop("found", "between")
    earlier = Window.partitionBy("row").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("gap") + F.length("candidate")).over(earlier), F.lit(0)) + F.col("gap")
    return each.withColumn("start", start).drop("row", "n", "gap")


def with_features(findings: DataFrame) -> DataFrame:
    numbers = findings.withColumns({f"feature_{k}": F.expr(v).cast("double") for k, v in FEATURES.items()})
    return VectorAssembler(inputCols=[f"feature_{k}" for k in FEATURES], outputCol="features").transform(numbers).drop(
        *[f"feature_{k}" for k in FEATURES])


def train_filter(findings: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """Learn from reviewed findings: ``candidate``, ``before``, ``after`` and ``label`` (1 for a secret)."""
    rows = with_features(findings.where("candidate <> '' and label is not null").select(
        "candidate", F.coalesce("before", F.lit("")).alias("before"), F.coalesce("after", F.lit("")).alias("after"), F.col("label").cast("double").alias("label")))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)


def starter_findings(spark: SparkSession, rows: int = 12000) -> DataFrame:
    """Reviewed findings to begin with, made up from the usual shapes of keys and of harmless strings."""
    made = spark.range(rows).select(F.col("id"), F.expr("sha1(string(id))").alias("hex"), F.expr("md5(string(id))").alias("short"),
                                    F.expr("regexp_replace(base64(unhex(sha1(string(id)))), '=', '')").alias("mixed"),
                                    F.expr("lpad(string(pmod(xxhash64(id), 10000000000000000)), 16, '4')").alias("digits"))

    def pick(values: list[str], by: int) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.pmod(F.xxhash64("id", F.lit(by)), F.lit(len(values))).cast("int"))

    name = pick(["token", "TOKEN", "secret", "password", "api_key", "access-key", "auth", "private_key"], 1)
    sign = pick([' = "', "=", ': "', ": ", " = '", '="'], 2)
    thing = pick(["commit ", "sha1: ", "id=", "etag: \"", "build ", "order ", "checksum = "], 3)
    prose = pick(["of the ", "is ", "and ", "la ", "der ", "", "with\n", "| ", "*** "], 4)
    word = pick(DICTIONARY, 5)
    letters = F.translate("short", "0123456789", "ghijklmnop")
    some = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(9)).cast("int")
    close = pick([' = "', ': "', '="', " = '", "="], 8)
    typed = F.concat(F.initcap(F.substr(letters, F.lit(1), some + 3)), F.substring("digits", 9, 2), pick(["&", "!", "#", "$", "", "?x"], 9))
    common = pick(["see", "the", "your", "must", "it", "please", "never", "changed", "use", "a", "and", "keep"], 10)
    blank = pick(["${PASSWORD}", "<password>", "{token}", "None", "null", "str", "required", "get_secret()", "os.environ[0]", "********"], 11)
    marked = F.concat(pick(["ghp_", "gho_", "glpat-", "xoxb-", "sk_live_", "npm_", "hf_", "AIza"], 21), "mixed")
    access_id = F.concat(pick(["AKIA", "ASIA"], 22), F.upper(F.substring(F.translate("short", "01389", "ghxyz"), 1, 16)))
    web_token = F.concat(F.lit("eyJ"), "short", F.lit("."), "mixed", F.lit("."), letters)
    block = F.concat(F.lit("-----BEGIN PRIVATE KEY-----\n"), F.repeat("mixed", 9), F.lit("\n-----END PRIVATE KEY-----"))
    header = pick(["Authorization: Bearer ", "authorization: bearer ", "-H 'Authorization: Bearer ", "Bearer "], 23)
    end = pick([" ", "\n", ".", ", and", ""], 24)
    # Names of files, pages and parts: words of any language with dates and numbers between them.
    parts = [F.substring(letters, 1 + 5 * i, 4 + i) for i in range(3)] + [F.lit("2024"), F.substring("digits", 12, 2)]
    slug = F.concat_ws("-", parts[0], parts[3], parts[4], parts[1])
    file_name = F.concat_ws("_", word, parts[3], parts[2], F.concat(F.lit("v"), parts[4]), parts[0])
    page = F.concat(pick(["com/", "org/a/", "posts/", "static/", "11/", "../lib/"], 25), F.concat_ws("/", word, parts[3], parts[4], parts[1]))
    model = F.concat(F.upper(parts[2]), F.substring("digits", 9, 4), F.lit("-"), F.upper(parts[1]), F.substring("digits", 3, 3))
    lookalikes = [(slug, prose, end), (file_name, prose, pick([".pdf", ".txt ", " "], 26)), (page, pick(["https://example.", "see example.", "", "python3."], 27), end),
                  (model, prose, end), (F.concat(F.lit("com/a/"), F.col("hex")), F.lit("https://example."), pick([".js", "/x", " "], 28)),
                  (F.concat(word, F.lit("/"), slug), prose, pick([".jpg", " ", ""], 29)), (F.upper(F.substring("short", 1, 20)), prose, end)]
    kinds = [  # candidate, before, after, label
        *[(*lookalike, 0) for lookalike in lookalikes],
        *[(key, prose, end, 1) for key in (marked, access_id, web_token, block)], ("hex", header, end, 1), ("mixed", header, end, 1),
        ("hex", F.concat(prose, name, sign), F.lit('" '), 1), ("mixed", F.concat(prose, name, sign), F.lit('"\n'), 1),
        ("short", F.concat(name, sign), F.lit("' "), 1), (F.upper("hex"), F.concat(prose, name, sign), F.lit('"!! '), 1),
        ("digits", prose, F.lit(" "), 0), ("digits", F.concat(F.lit("card "), sign), F.lit(" "), 0),
        ("hex", F.concat(prose, thing), F.lit(" "), 0), (F.concat(word, F.lit("-"), pick(DICTIONARY, 6), F.lit("-2024-01")), prose, F.lit(".html"), 0),
        (F.concat(F.lit("static/"), word, F.lit("/"), F.substring("short", 1, 8)), F.lit("https://example.com/"), F.lit(".js"), 0),
        (F.concat(F.lit("example-"), word, F.lit("-00000000")), F.concat(name, sign), F.lit('"'), 0),
        (typed, F.concat(prose, name, close), pick(['"', '" ', "'\n", "\n"], 12), 1), (typed, F.concat(name, F.lit(": ")), pick(["\n", " then", ""], 13), 1),
        (F.substr(letters, F.lit(1), some + 5), F.concat(prose, name, close), pick(['"', '" and', "\n"], 14), 1),
        (F.concat(word, pick(DICTIONARY, 15)), F.concat(name, close), pick(['"', '" and', "\n"], 16), 1),
        (F.substr(letters, F.lit(1), some + 5), F.concat(name, F.lit(": ")), F.lit("\n"), 1),
        (typed, F.lit("postgres://app:"), F.lit("@db.example.com/x"), 1), (F.substr(letters, F.lit(1), some + 5), F.lit("https://me:"), F.lit("@example.com"), 1),
        *[(common, F.concat(prose, name, F.lit(": ")), pick([" the rest", " be long", ", then"], n), 0) for n in (17, 19, 20)], (blank, F.concat(name, sign), pick(['"', "\n", " "], 18), 0)]
    kind = F.array(*[F.struct((F.col(c) if isinstance(c, str) else c).alias("candidate"), b.alias("before"), a.alias("after"), F.lit(y).alias("label"))
                     for c, b, a, y in kinds])
    # Stored, so that the features of the filter are not compiled together with all these expressions.
    return store_once(made.select(F.get(kind, (F.col("id") % len(kinds)).cast("int")).alias("k")).select("k.*"), "starter-findings")


def judge(found: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Add ``probability`` that a candidate is a secret, and the decision ``is_secret``."""
    judged = model.transform(with_features(found)).withColumn("probability", F.get(vector_to_array("probability"), 1))
    return judged.drop("features", "rawPrediction", "prediction").withColumn("is_secret", F.col("probability") >= SECRET_FROM)


def remove_secrets(docs: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Replace every secret in every ``text`` by a mask; all rows and other columns stay."""
    content = F.unhex(F.md5("text"))
    own = docs.where(F.col("text").rlike(CANDIDATE)).withColumn("content", content)
    found = judge(candidates(own.select("content", "text").dropDuplicates(["content"])), model).where("is_secret")
    secrets = found.groupBy("content").agg(
        F.array_sort(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), F.length("candidate").alias("length")))).alias("places"),
        F.collect_set(F.when(F.length("candidate") >= UNMISTAKABLE, F.col("candidate"))).alias("secrets"))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    in_place = F.aggregate("places", begin, lambda s, p: F.struct(
        F.concat(s["done"], F.substr("text", s["at"] + 1, p["start"] - s["at"]), F.lit(MASK)).alias("done"), (p["start"] + p["length"]).alias("at")),
        lambda s: F.concat(s["done"], F.substr("text", s["at"] + 1)))
    longest = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))
    clean = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.aggregate(longest, in_place, lambda t, s: F.replace(t, s, F.lit(MASK))))
    masked = own.join(secrets, "content", "left").withColumn("text", clean).select(*docs.columns)
    return docs.where(~F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))).unionByName(masked)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every candidate of every document: its place, a digest instead of itself, and the judgement."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = judge(candidates(docs), train_filter(starter_findings(spark)))
    return found.select("doc_id", "start", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"), "probability", "is_secret")
