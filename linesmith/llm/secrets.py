"""Secrets in texts: keys, tokens and passwords, without look-alikes.

A pattern finds every value assigned to a secret's name, passwords in addresses, signed
tokens (JWT), private keys and long runs of key characters that hold a digit. Most kinds of identifiers look
like the last, so a random forest judges each candidate by its length, the changes
between kinds of characters, how much of it dictionary words cover, whether it is part of
a path or address, and the words around it. Everything runs as built-in Spark expressions.

The forest learns from labelled findings. Where none are at hand, ``evident_label``
labels the candidates whose form leaves no doubt: published key forms, values assigned
to a secret's name and passwords in addresses on one side, plain numbers, addresses and ordinary
words on the other.

Code that only names a secret has none: an unquoted value that is a type, a null, a variable
(``$TOKEN``, ``self.token``) or a call is no candidate.

Defined results for odd rows: null and blank texts have no findings; rows with equal or null
ids give findings one by one; without labels of both kinds every candidate that isn't
evidently harmless is reported.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from linesmith.llm.storage import stored
from linesmith.llm.texts import text_rows

REPLACEMENT = "[secret]"
_KEY = r"[A-Za-z0-9+/_\-]"
#: Names under which programs keep secrets.
SECRET_NAMES = (r"(?=[abcpstABCPST])(?i:token|secret|passw(?:or)?d|passphrase|passwd|pwd|api.?key|access.?key|private.?key|secret.?key"
                r"|auth(?:orization)?|credentials?|bearer)[0-9]{0,3}")
#: A name with its sign of assignment, perhaps with a type between them: ``"password": ``, ``token: str = ``.
ASSIGNED = (SECRET_NAMES + r"(?![A-Za-z0-9_\-])[\"')\]]{0,3}+[ \t]*+(?::[ \t]*+[A-Za-z][\w.]*+[ \t]++=(?=[ \t])|:=|=>|={1,3}+|:(?!//))"
            r"[ \t]*+(?:(?i:bearer|basic)[ \t]++)?+")
_ADDRESS = r"://[^\s/:@\"'<>]*+:"
#: What stands before a value that has a name or an address, up to the value's first character.
_LEAD = rf"^(?:{_ADDRESS}|{ASSIGNED}[\"']?+)"
_TEMPLATE = r"\$\{|\{\{|%\(|[a-z][a-z0-9+.\-]*+://|\[secret\]"
_REFERENCE = (rf"{_TEMPLATE}|\$[A-Z_(]|(?:[\w.$>\-]*?{SECRET_NAMES}|(?i:null|nil|none|true|false|undefined|str|string|bytes|int|bool|boolean|any"
              r"|number))(?![^\s,;)}\]])|[A-Za-z_][\w.]*+(?:\((?:[\"']|[^\s()]*+\)++(?![^\s,;.:]))|\[[\"'])")
#: A private key in its text form, whole or cut off.
_PRIVATE_KEY = r"-----BEGIN (?:[A-Z0-9]++ )*?PRIVATE KEY(?: BLOCK)?-----[^\-]*+(?:-(?!----)[^\-]*+)*+(?:-----END [A-Z0-9 ]++-----)?"
CANDIDATE = "|".join([
    _PRIVATE_KEY,
    rf"{_ADDRESS}[^\s/\"'<>]+(?=@)",
    rf"{ASSIGNED}(?:\"(?!{_TEMPLATE})(?:\\.|[^\"\\\n])++(?=\")|'(?!{_TEMPLATE})(?:\\.|[^'\\\n])++(?=')"
    rf"|(?!{_REFERENCE})(?:(?![,;&][\w.\-]++=)[^\s\"'])+(?<![,;.)\]}}>]))",
    rf"(?<!{_KEY})eyJ[A-Za-z0-9_\-]++(?:\.[A-Za-z0-9_\-]++){{1,4}}+",
    # a run that ends as the name of an assigned value leaves the value to be found
    rf"(?<!{_KEY})(?=[A-Za-z+/_\-]*+[0-9])(?={_KEY}{{16}})(?!{_KEY}*{ASSIGNED}[^\s=]){_KEY}++={{0,2}}"])
#: What every candidate has and few plain texts do: a digit in a run of 16 key characters, a sign after a secret's name, or
#: the start of an address, a token or a private key. Only signs and digits are looked at closely, so it is found much faster.
_IN_RUN = "|".join(rf"(?<={_KEY}{{{n}}})(?={_KEY}{{{16 - n}}})" for n in range(1, 17))
TRACE = (rf"(?=[0-9=:J\-])(?:[0-9](?:{_IN_RUN})|[=:](?<={SECRET_NAMES}[\"')\]]{{0,3}}[ \t]{{0,8}}[=:]|[ \t]{{9}}[=:])"
         rf"|{_ADDRESS}|J(?<=eyJ)|-----BEGIN )")
CONTEXT_CHARS = 40
#: Least length of a secret that is replaced in the rest of its document too.
REPEATED_CHARS = 10
#: Published forms of access keys.
KEY_FORMS = r"^-----BEGIN |^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-|^sk_live_|^AIza[A-Za-z0-9_\-]{35}$|^eyJ[\w\-]+\.[\w\-]+"
#: Words in the dictionary, the most frequent ones of all texts; their least length, and how often they occur at least.
DICTIONARY_WORDS = 5000
DICTIONARY_LETTERS = 4
DICTIONARY_COUNT = 3
#: Bound on the labelled findings that grow the forest.
TRAINING_FINDINGS = 20_000
TREES = 30
DEPTH = 6

FEATURES = ["length", "digits", "uppers", "lowers", "letter_digit_changes", "case_changes", "signs", "covered",
            "in_path", "named", "assigned", "quoted", "prose"]


def has_candidate(text: Column) -> Column:
    """Whether a text has a value that could be a secret; false for null."""
    return F.coalesce(F.when(text.rlike(TRACE), text.rlike(CANDIDATE)), F.lit(False))


def candidates(docs: DataFrame) -> DataFrame:
    """Every value that could be a secret, with its first character's place and the text on both sides.

    The text before it holds its whole name or address, however long.
    """
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    gaps = F.split("text", CANDIDATE, -1)
    rows = (text_rows(docs, "doc_id", "text").where(has_candidate(F.col("text")))
            .select("doc_id", found.alias("found"), gaps.alias("gaps")))
    ahead = lambda i: F.aggregate(F.slice("gaps", 1, i + 1), F.lit(0), lambda n, g: n + F.char_length(g)) \
        + F.aggregate(F.slice("found", 1, i), F.lit(0), lambda n, g: n + F.char_length(g))
    spans = F.transform("found", lambda value, i: F.struct(
        ahead(i).alias("start"), value.alias("match"), F.right(F.get("gaps", i), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(CONTEXT_CHARS)).alias("after")))
    spans = rows.select("doc_id", F.explode(spans).alias("span")).select("doc_id", "span.*")
    lead = F.regexp_extract("match", _LEAD, 0)
    spans = spans.withColumn("lead", F.when(lead != F.col("match"), lead).otherwise(""))
    return spans.select("doc_id", (F.col("start") + F.char_length("lead")).alias("start"),
                        F.substring("match", F.char_length("lead") + 1, F.char_length("match")).alias("value"),
                        F.concat("before", "lead").alias("before"), "after")


def frequent_words(docs: DataFrame) -> list[str]:
    """The most frequent words of all texts.

    What stands between spaces is counted first, so that only the different ones are cut into words.
    """
    pieces = text_rows(docs, "doc_id", "text").select(F.explode(F.split(F.lower("text"), " ")).alias("piece"))
    pieces = pieces.where(F.octet_length("piece") >= DICTIONARY_LETTERS).groupBy("piece").count()
    words = pieces.select(F.explode(F.split("piece", r"[^\p{L}]+")).alias("word"), "count").where(F.char_length("word") >= DICTIONARY_LETTERS)
    counts = words.groupBy("word").agg(F.sum("count").alias("count")).where(F.col("count") >= DICTIONARY_COUNT)
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """The numbers by which a candidate is judged, as columns beside it."""
    value, before = F.col("value"), F.col("before")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.char_length(value)
    runs = F.filter(F.split(F.lower(value), "[^a-z]+"), lambda run: run.isin(dictionary or [""]))
    columns = {
        "length": F.char_length(value), "digits": share("[0-9]"), "uppers": share("[A-Z]"), "lowers": share("[a-z]"),
        "letter_digit_changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"), "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "signs": share(r"[+/_\-=]"), "covered": F.aggregate(runs, F.lit(0), lambda n, run: n + F.char_length(run)) / F.char_length(value),
        "in_path": before.rlike(r"[/@.\\]$") | F.col("after").rlike(r"^[@/\\]|^\.[A-Za-z]") | value.rlike("/.*/"),
        "named": before.rlike(rf"{SECRET_NAMES}\W{{0,6}}$|{ASSIGNED}[\"']?$|{_ADDRESS}$"),
        "assigned": before.rlike(rf"[=:]\s*[\"']?$|{ASSIGNED}[\"']?$"), "quoted": before.rlike("[\"']$"),
    }
    # A sentence goes on after the word that follows a name and a colon, or that word is a common one.
    columns["prose"] = (before.rlike(r":[ \t]*$") & value.rlike(r"^\p{L}+[,.;:!?]*$")
                        & (F.col("after").rlike(r"^[ \t]+[\p{L}\p{N}]") | (columns["covered"] == 1)))
    return found.withColumns({name: columns[name].cast("double") for name in FEATURES})


def evident_label() -> Column:
    """1 for evident secrets, 0 for evident look-alikes, null for the rest; over ``with_features`` rows."""
    secret = F.col("value").rlike(KEY_FORMS) | ((F.col("named") == 1) & (F.col("assigned") == 1) & (F.col("prose") == 0))
    harmless = (F.col("prose") == 1) | (F.col("digits") == 1) | (F.col("in_path") == 1) | (F.col("covered") > 0.5) | (F.col("letter_digit_changes") < 0.05)
    return F.when(secret, 1.0).when(harmless, 0.0)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """One row per secret in ``docs`` (``doc_id``, ``text``): its place, value and surroundings.

    ``findings`` are labelled examples: ``value``, ``before``, ``after`` and ``label`` (1 for a
    secret). Without them the evident candidates of ``docs`` are the examples. The forest judges all candidates
    but those in a published key form, which are always reported. Each value counts once as an example,
    and secrets weigh as much as look-alikes, however rare they are.
    """
    dictionary = frequent_words(docs)
    rows = stored(with_features(candidates(docs), dictionary), "secret-candidates").withColumn("evident", evident_label())
    labelled = (rows.withColumn("label", F.col("evident")) if findings is None
                else with_features(findings, dictionary).withColumn("label", F.col("label").cast("double")))
    different = (labelled.where("label is not null").groupBy("label", F.xxhash64("value").alias("key"))
                 .agg(F.min(F.struct(*FEATURES)).alias("features")).select("label", "key", "features.*"))
    different = stored(different, "labelled-findings")
    secret, harmless = (different.where(kind).orderBy("key").limit(TRAINING_FINDINGS // 2) for kind in ("label = 1", "label != 1"))
    sizes = [secret.count(), harmless.count()]
    columns = ["doc_id", "start", "value", "before", "after"]
    if not all(sizes):
        return rows.where(F.coalesce("evident", F.lit(1.0)) == 1).select(*columns)
    sample = secret.withColumn("weight", F.lit(sum(sizes) / 2 / sizes[0])).union(harmless.withColumn("weight", F.lit(sum(sizes) / 2 / sizes[1])))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="vector", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="vector", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=17,
                                    cacheNodeIds=False).fit(vectors.transform(sample))
    return forest.transform(vectors.transform(rows)).where(F.col("value").rlike(KEY_FORMS) | (F.col("prediction") == 1)).select(*columns)


def redacted(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """The documents with every secret's text replaced; all other columns stay.

    A value of ``REPEATED_CHARS`` or more goes wherever its document has it. A shorter one may be
    part of ordinary words, so it goes only between the words beside which it was found.
    """
    value = F.struct(F.char_length("value").alias("length"), "value", "before", "after")
    values = secrets.groupBy(F.col("doc_id").alias("_owner")).agg(F.collect_set(value).alias("_values"))
    longest_first = F.reverse(F.array_sort("_values"))
    placed = F.reduce(longest_first, F.col("text"), lambda text, v: F.replace(
        text, F.concat(v["before"], v["value"], v["after"]), F.concat(v["before"], F.lit(REPLACEMENT), v["after"])))
    text = F.reduce(F.filter(longest_first, lambda v: v["length"] >= REPEATED_CHARS), placed,
                    lambda text, v: F.replace(text, v["value"], F.lit(REPLACEMENT)))
    # Only texts with a candidate can have a secret, so no others are shuffled.
    possible = has_candidate(F.col("text"))
    joined = docs.where(possible).join(values, docs["doc_id"].eqNullSafe(F.col("_owner")), "left")
    replaced = joined.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(text)).select(*docs.columns)
    return replaced.union(docs.where(~possible))


def document_secrets(spark, base_dir: str) -> DataFrame:
    """Every secret in ``documents``: document, place of its first character, length and digest of its value."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", F.col("start").cast("long").alias("start"), F.char_length("value").cast("long").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "value")
