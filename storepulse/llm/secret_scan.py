"""Leaked credentials in texts, with false alarms removed by a random forest.

Every long value with a digit is a candidate, and so is any value that follows the name of a credential or has
the format of an issued key. A word may hold several: JSON without spaces, lists and addresses are taken apart
into their keys, assigned values and passwords. A random forest judges it by its length, how its
characters change class, how much of it is ordinary words, whether it looks like a path or address,
and the words beside it. The forest is trained on labelled findings: pass your own, or let it learn from
``known_findings``, generated examples of credentials and of values that only look like them, together with the
candidates whose case ``clear_findings`` finds plain. A private key in PEM form counts as one word.

A null text counts as an empty one. A text without candidates has an empty list of secrets.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.stage_tables import keep

SHORTEST = 12
MASK = "[secret]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Words that name a credential, and words that name other long values.
SECRET_NAMES = ("token(?!i[sz])|secret(?!ar)|passw(?:or)?d|passwd|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential"
                "|auth(?!or(?!i[sz]))|bearer|(?<!public|cache|primary|foreign|sort)(?:^|[^a-z])key[^a-z0-9]{0,4}$")
PLAIN_NAMES = ("phone|tel|fax|card|iban|isbn|order|invoice|commit|revision|checksum|digest|integrity|hash|etag|sha-?(?:1|256|384|512)"
               "|md5|uuid|version|build|image|request")

# A private key in PEM form, its lines included; keys of 16,384 bits have about 12,700 characters.
PEM_BLOCK = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----[\s\S]{1,16000}?-----END [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"

# Formats that issuers reserve for credentials.
KEY_FORMATS = (
    "(?:AKIA|ASIA)[A-Z0-9]{16}",
    "AIza[A-Za-z0-9_-]{35}",
    "gh[pousr]_[A-Za-z0-9]{36}",
    "github_pat_[A-Za-z0-9_]{22,}",
    "glpat-[A-Za-z0-9_-]{20,}",
    "npm_[A-Za-z0-9]{36}",
    "pypi-[A-Za-z0-9_-]{50,}",
    "hf_[A-Za-z0-9]{34}",
    "xox[abprs]-[A-Za-z0-9-]{10,}",
    "[rs]k_live_[A-Za-z0-9]{16,}",
    "SG[.][A-Za-z0-9_-]{22}[.][A-Za-z0-9_-]{43}",
    "eyJ[A-Za-z0-9_-]{10,}[.]eyJ[A-Za-z0-9_-]{10,}[.][A-Za-z0-9_-]{10,}",
    PEM_BLOCK,
)
KEY = f"(?:{'|'.join(KEY_FORMATS)})"
ISSUED = f"^{KEY}$"

# What stands where a credential would be in examples and templates.
PLACEHOLDER = "(?i)change-?_?me|example|placeholder|dummy|redacted|your[_-]|x{5}|[*]{3}|123456|[$][{(]"

# Such a key anywhere in a word, also behind an escaped character as in %3D or \\n.
KEY_INSIDE = rf"(?:(?<![A-Za-z0-9_])|(?<=%[0-9A-Fa-f]{{2}})|(?<=\\[nrt])){KEY}(?![A-Za-z0-9_])"

# A name with the sign that assigns a value to it, at the beginning of a word or part; \x22 and \x27 are quotes.
OWN_NAME = r"^([A-Za-z0-9_.-]{1,40}\\?[\x22\x27]?[=:])"

# Words that hold more than one value: JSON, addresses, and assignments in a row.
COMPOUND = r"[\x22\x27][=:]|://|[?&;,][A-Za-z0-9_.-]{1,40}="
ADDRESS_PASSWORD = r"://[^/:@]*:([^/\x22\x27]+)@"
ASSIGNED = (r"[A-Za-z0-9_.-]{1,40}\\?[\x22\x27]?[=:]"
            r"(?:\\?\x22[^\x22]+|\\?\x27[^\x27]+|[^\x22\x27&;,@/\[{\\][^\x22\x27&;,@}\]]*)")

# What is left of a word or part without its name, opening quotes and brackets, and closing punctuation.
VALUE = "(?s)" + OWN_NAME.replace("^(", "^(?:") + r"?\\?[\x22\x27(<\[{]*(.*?)[^A-Za-z0-9+/=_-]*$"

# Ordinary words that identifiers, file names and placeholders are made of.
DICTIONARY = (
    "about access account address admin after agent alpha archive array article audio author backup batch before beta "
    "block board book branch build button cache change channel check class client cloud code column comment config "
    "content control copy count create customer data date default delete design detail device direct docs document "
    "domain down draft dummy edit email engine error event example export factory fake false field file filter final "
    "first folder form format frame front function group guide header height help history home host house html image "
    "import index info input install item json label language large last launch layout level library light line link "
    "list local login main manager market master media member menu message method mobile model module month name "
    "network news note number object office online open option order output page panel parent part password path "
    "photo picture placeholder plugin point policy post price private process product profile program project public "
    "query random read record release remote report request resource response result root sample schema screen script "
    "search secret section select server service session setting share short simple site size small source stage "
    "start state static status stock store stream string style summary support system table target task team template "
    "test text theme thumb time title token tool track tree true type update upload user value version video view web "
    "week width window word work world year your").split()

FEATURES = ("length", "class_changes", "case_changes", "digits", "variety", "dictionary", "hexadecimal", "address",
            "path", "assigned", "secret_name", "plain_name", "issued", "placeholder")

# Bounds of the fitting work; every candidate is judged whatever they are.
TRAINING_FINDINGS = 20_000
EXAMPLES = 150  # of each kind of known finding
TREES = 20
DEPTH = 6


def candidates(documents: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id, word`` (its number from 0), ``value, name, after``.

    ``name`` is what stands before the value: the two words before it and, as in ``password=...``, the
    beginning of its own word. Documents without candidates keep one row with nulls.
    """
    # The text around PEM blocks is split at white space; each block stays whole, as one word.
    outside = f"split(text, r'{PEM_BLOCK}')"
    words = f"""IF(NOT contains(text, 'PRIVATE KEY'), split(text, r'{WHITE_SPACE}'),
                   flatten(transform({outside}, (part, n) -> concat(split(part, r'{WHITE_SPACE}'),
                           filter(array(get(regexp_extract_all(text, r'{PEM_BLOCK}', 0), n)), block -> block IS NOT NULL)))))"""
    # A key is cut out before the rest of its word is looked at, so it counts once.
    rest = f"regexp_replace(words[i], r'{KEY_INSIDE}', '')"
    keys = f"transform(regexp_extract_all(words[i], r'{KEY_INSIDE}', 0), k -> concat(regexp_extract(words[i], r'{OWN_NAME}', 1), k))"
    named = "(coalesce(get(named, i - 1), false) OR coalesce(get(named, i - 2), false))"
    long = f"length(p) >= {SHORTEST} AND p RLIKE '[0-9]'"
    wanted = f"""p -> regexp_extract(p, r'{VALUE}', 1) <> '' AND ({long} OR {named}
                 OR regexp_extract(p, r'{OWN_NAME}', 1) RLIKE '(?i:{SECRET_NAMES})')"""
    inside = f"""filter(concat(transform(regexp_extract_all({rest}, r'{ADDRESS_PASSWORD}', 1), p -> concat('password:', p)),
                               regexp_extract_all(regexp_replace({rest}, r'{ADDRESS_PASSWORD}', '://'), r'{ASSIGNED}', 0)), {wanted})"""
    whole = f"filter(IF({named} OR {rest} RLIKE r'{OWN_NAME}', array({rest}), split({rest}, '[,;|]')), {wanted})"
    parts = f"""concat({keys}, CASE WHEN NOT {rest} RLIKE r'{COMPOUND}' THEN {whole} WHEN size({inside}) > 0 THEN {inside}
                WHEN size({keys}) > 0 THEN array() ELSE filter(array({rest}), {wanted}) END)"""
    found = F.expr(f"""
        flatten(transform(filter(sequence(0, greatest(size(words) - 1, 0)),
                                 i -> {named} OR named[i] OR length(words[i]) >= {SHORTEST}
                                      AND (words[i] RLIKE '[0-9]' OR words[i] RLIKE r'{KEY}|://')),
                i -> transform({parts}, p -> named_struct(
                    'word', i, 'raw', p, 'after', coalesce(get(words, i + 1), ''),
                    'before', concat_ws(' ', get(words, i - 2), get(words, i - 1))))))""")
    value, own_name = F.regexp_extract("at.raw", VALUE, 1), F.regexp_extract("at.raw", OWN_NAME, 1)
    return (documents.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", F.expr(words).alias("words"))
            .withColumn("named", F.transform("words", lambda word: word.rlike(f"(?i:{SECRET_NAMES})")))
            .select("doc_id", F.explode_outer(found).alias("at"))
            .select("doc_id", "at.word", value.alias("value"),
                    F.trim(F.lower(F.concat_ws(" ", "at.before", own_name))).alias("name"), F.lower("at.after").alias("after")))


def _share(pattern: str, value: Column) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.greatest(F.length(value), F.lit(1))


def with_features(found: DataFrame) -> DataFrame:
    """Add the columns named in ``FEATURES`` to rows with ``value, name, after``."""
    value = F.coalesce("value", F.lit(""))
    name, after = F.coalesce("name", F.lit("")), F.coalesce("after", F.lit(""))
    length = F.greatest(F.length(value), F.lit(1))
    flag = lambda condition: condition.cast("double")
    return found.withColumns({
        "length": F.length(value).cast("double"),
        "class_changes": _share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]", value),
        "case_changes": _share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]", value),
        "digits": _share("[0-9]", value),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(64)),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / length,
        "hexadecimal": flag(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")),
        "address": flag(value.rlike("@[^@]*[.]|://|[.][a-z]{2,}")),
        "path": _share("[/.]", value),
        "assigned": flag(name.rlike("[=:]$")),
        "issued": flag(value.rlike(ISSUED)),
        "placeholder": flag(value.rlike(PLACEHOLDER)),
        "secret_name": flag(name.rlike(SECRET_NAMES)),
        "plain_name": flag(name.rlike(PLAIN_NAMES) | after.rlike(PLAIN_NAMES)),
    })


# Known findings: label, the name before the value, the value and the word after it. The values are SQL over three
# columns of random characters: ``hex`` (0-9, a-f), ``mixed`` (letters of both cases and digits) and ``low`` (a-z), and ``n``,
# a number from 8 to 23.
KNOWN_FINDINGS = (
    (1, "token =", "left(hex, 40)", ""),
    (1, "use api_key=", "left(hex, 32)", ""),
    (1, "the secret:", "left(hex, 64)", ""),
    (1, "export db_password=", "left(mixed, n)", ""),
    (1, "user password:", "left(mixed, n)", "and"),
    (1, "password:", "concat(left(low, 3), left(hex, 2), left(mixed, 4))", ""),
    (1, "password=", "left(hex, n)", ""),
    (1, "authorization: bearer", "left(mixed, 20 + n)", ""),
    (1, "aws_secret_access_key =", "left(mixed, 40)", ""),
    (1, "\"client_secret\":", "left(mixed, 10 + n)", ""),
    (1, "", "concat('AKIA', upper(left(mixed, 16)))", "in"),
    (1, "login with", "concat('ghp_', left(mixed, 36))", ""),
    (1, "", "concat('glpat-', left(mixed, 20))", ""),
    (1, "key=", "concat('AIza', left(mixed, 35))", ""),
    (1, "cookie:", "concat('eyJ', left(mixed, 30), '.eyJ', left(mixed, 40), '.', left(mixed, 43))", ""),
    (1, "", "concat('-----BEGIN PRIVATE KEY-----', mixed, mixed, mixed, '-----END PRIVATE KEY-----')", ""),
    (0, "fixed in commit", "left(hex, 40)", "which"),
    (0, "see", "left(hex, 40)", "for"),
    (0, "", "left(hex, 12)", ""),
    (0, "sha256:", "left(hex, 64)", ""),
    (0, "", "left(hex, 64)", "release.tar.gz"),
    (0, "image digest", "concat('sha256:', left(hex, 64))", ""),
    (0, "md5 checksum =", "left(hex, 32)", ""),
    (0, "integrity=", "concat('sha512-', left(mixed, 86), '==')", ""),
    (0, "src=", "concat('data:image/png;base64,iVBORw0KGgo', mixed, mixed)", ""),
    (0, "", "concat('iVBORw0KGgo', mixed, mixed)", ""),
    (0, "request id:", "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 4), substr(hex, 21, 12))", ""),
    (0, "", "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 4), substr(hex, 21, 12))", ""),
    (0, "password:", "concat('changeme', left(translate(hex, 'abcdef', '012345'), 6))", ""),
    (0, "password=", "concat('example', left(hex, 3))", ""),
    (0, "api_key =", "concat('your_api_key_', left(low, 4))", ""),
    (0, "", "concat('AKIA', upper(left(mixed, 9)), 'EXAMPLE')", ""),
    (0, "the password", "left(low, n - 5)", "was"),
    (0, "token of", "left(low, n - 5)", "and"),
    (0, "auth:", "left(low, n - 5)", ""),
    (0, "authorization:", "initcap(left(low, n - 5))", ""),
    (0, "tokenizer:", "concat(left(low, 4), '-base-', left(low, 5), '-v2')", ""),
    (0, "", "left(mixed, 10 + n)", ""),
    (0, "name =", "left(mixed, 10 + n)", ""),
)


def known_findings(spark: SparkSession) -> DataFrame:
    """``EXAMPLES`` generated findings of each kind in ``KNOWN_FINDINGS``: ``value, name, after, label``.

    They teach the forest what a corpus may not hold often enough: that the same characters are a credential after
    ``api_key=`` and none after ``commit``.
    """
    characters = lambda text: f"concat_ws('', transform(sequence(1, 128), i -> substr('{text}', 1 + pmod(xxhash64(id, kind, i), {len(text)}), 1)))"
    kinds = ", ".join(f"({kind}, {label}, r'{name}', r'{after}')" for kind, (label, name, _, after) in enumerate(KNOWN_FINDINGS))
    value = "CASE kind " + " ".join(f"WHEN {kind} THEN {made}" for kind, (_, _, made, _) in enumerate(KNOWN_FINDINGS)) + " END"
    letters = "abcdefghijklmnopqrstuvwxyz"
    return (spark.range(EXAMPLES, numPartitions=1)
            .selectExpr("id", f"inline(array({kinds}))").toDF("id", "kind", "label", "name", "after")
            .selectExpr("*", f"{characters('0123456789abcdef')} AS hex", f"{characters(letters + letters.upper() + '0123456789')} AS mixed",
                        f"{characters(letters)} AS low", "CAST(8 + pmod(xxhash64(id), 16) AS int) AS n")
            .selectExpr(f"{value} AS value", "name", "after", "CAST(label AS double) AS label"))


def clear_findings(found: DataFrame) -> DataFrame:
    """Candidates whose case is plain, with ``label`` 1 for a secret and 0 for a false alarm.

    Secrets: formats that issuers reserve, and mixed values assigned to the name of a credential.
    False alarms: placeholders, mere numbers, addresses, values made of ordinary words or of few characters, words in
    letters of one case, unless they are long and assigned to a name, and what neither has a reserved format nor
    stands after the name of a credential.
    """
    letters = (F.col("case_changes") > 0.1) & (F.col("length") >= 16) & ~F.col("value").rlike("^[a-z]*(?:[A-Z]{1,3}[a-z]+)*$")
    secret = (F.col("placeholder") == 0) & ((F.col("issued") == 1) | (
        (F.col("secret_name") == 1) & (F.col("assigned") == 1) & ((F.col("class_changes") > 0.1) | letters)
        & (F.col("dictionary") < 0.3) & (F.col("address") == 0)))
    harmless = ((F.col("placeholder") == 1) | F.col("value").rlike("^[0-9]*$") | (F.col("address") == 1) | (F.col("dictionary") > 0.5)
                | (F.size(F.array_distinct(F.split("value", ""))) < 6) | (F.col("secret_name") == 0)
                | ((F.col("assigned") == 0) | (F.col("length") < 16)) & F.col("value").rlike("^(?:[A-Z]?[^A-Z0-9]+|[^a-z0-9]+)$"))
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where(F.col("label").isNotNull())


def score_candidates(found: DataFrame, labelled: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``score``, the forest's probability that a candidate is a secret.

    ``labelled`` has ``label`` and the columns in ``FEATURES``; about ``TRAINING_FINDINGS`` of its rows for
    each label, chosen by hash, train the forest. With a single label among them, or none, there is
    nothing to tell apart: every candidate then gets that label as its score, or 0.5.
    """
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return found.withColumn("score", F.lit(float(next(iter(sizes), 0.5))))
    part = F.abs(F.xxhash64("value", "name") % 1_000_000) / 1_000_000
    share = F.when(F.col("label") == 1, TRAINING_FINDINGS / sizes[1.0]).otherwise(TRAINING_FINDINGS / sizes[0.0])
    weight = F.when(F.col("label") == 1, 1.0 / min(sizes[1.0], TRAINING_FINDINGS)).otherwise(
        1.0 / min(sizes[0.0], TRAINING_FINDINGS)) * min(*sizes.values(), TRAINING_FINDINGS)
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="sqrt",
                                    weightCol="weight", maxMemoryInMB=64)
    model = forest.fit(vector.transform(labelled.where(part < share).withColumn("weight", weight))
                       .select("features", "label", "weight"))
    return (model.transform(vector.transform(found)).withColumn("score", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """``doc_id, n_candidates, secrets``: the values judged to be secrets, with word number and score.

    ``labelled`` may give findings of your own: ``value, name, after`` and ``label`` (1 or 0).
    """
    found = keep(candidates(documents), "secret-candidates")
    judged = with_features(found.where(F.col("value") != ""))
    known = (clear_findings(judged).unionByName(with_features(known_findings(documents.sparkSession)), allowMissingColumns=True)
             if labelled is None else with_features(labelled))
    scored = score_candidates(judged, known).select("doc_id", "word", "value", "score")
    without = found.where(F.coalesce("value", F.lit("")) == "").select(
        "doc_id", F.lit(None).cast("int").alias("word"), F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("double").alias("score"))
    secret = F.when(F.col("score") >= threshold, F.struct("word", "value", "score"))
    return scored.unionByName(without).groupBy("doc_id").agg(
        F.count("value").alias("n_candidates"), F.sort_array(F.collect_list(secret)).alias("secrets"))


def redact(documents: DataFrame, scanned: DataFrame) -> DataFrame:
    """The documents with every secret found in their text replaced by ``MASK``."""
    secrets = scanned.where(F.size("secrets") > 0).select(
        F.col("doc_id").alias("_of"), F.transform("secrets", lambda s: s["value"]).alias("_values"))
    # Longer values first, as they may hold shorter ones. A short one is masked only where it stands by itself.
    longest = F.expr("array_sort(array_distinct(_values), (a, b) -> length(b) - length(a))")
    alone = lambda value: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), value, F.lit(r"\E(?![A-Za-z0-9])"))
    masked = F.aggregate(longest, F.col("text"), lambda text, value: F.when(
        (F.length(value) < SHORTEST) & ~F.contains(value, F.lit(r"\E")), F.regexp_replace(text, alone(value), F.lit(MASK)))
        .otherwise(F.replace(text, value, F.lit(MASK))))
    return (documents.join(secrets, F.col("doc_id") == F.col("_of"), "left")
            .withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(masked))
            .select(*documents.columns))


def secret_report(documents: DataFrame) -> DataFrame:
    """One row per document: candidates, secrets, and where they stand; values only as SHA-256."""
    return scan_secrets(documents).select(
        "doc_id", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"),
        F.transform("secrets", lambda s: F.struct(
            s["word"].alias("word"), F.length(s["value"]).alias("n_chars"), F.sha2(s["value"], 256).alias("sha256"),
            F.round(s["score"], 4).alias("score"))).alias("secrets"))
