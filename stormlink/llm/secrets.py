"""Finding credentials in texts with a random forest.

Long words that hold a digit or begin like a well-known service's key are candidates, and so is
whatever follows a credential word and ``=`` or ``:``, of any length and with any characters.
Most are harmless: checksums, ids, version names, file paths, placeholders. A random forest tells them apart by the candidate's length, its changes between
kinds of characters, how much of it common words cover, the document's path, and the words
around it. The forest is fitted on labelled findings with Spark ML and then applied as plain
column expressions, so documents are scanned without leaving the JVM.
"""

from __future__ import annotations

import json
import random
import string
from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.tables import read_table

LEAST_LENGTH = 16
#: Characters of a long word; everything else separates words.
SEPARATORS = "[^A-Za-z0-9_+/-]+"
REMOVED = "[secret removed]"

#: Beginnings by which well-known services mark their keys.
KNOWN_BEGINNINGS = "(AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|sk_live_|rk_live_|sk-|xox[abeprs]-|SG|npm_|pypi-|dop_v1_|hf_|eyJ)"
SECRET_WORDS = "(?i)(token|secret|passw|pwd|api_?key|access_?key|credential|auth|bearer|private)"
#: A long word that holds a digit or begins like a known key.
LONG_WORD = f"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9]|{KNOWN_BEGINNINGS})[A-Za-z0-9_+/-]{{{LEAST_LENGTH},}}+"
#: A credential word and the sign that gives it a value.
GIVING = (
    r"(?i:(?<![A-Za-z0-9_+/-])(?>[A-Za-z0-9_+/-]*?(?:token|secret|passw|passphrase|pwd|key|credential|auth|bearer|private))[A-Za-z0-9_+/-]*+"
    r"[\"'\])]{0,2}+[ \t]*+(?::=|=>|={1,3}|:)[ \t]*+(?:(?:bearer|basic)[ \t]++)?)"
)
#: A value given to a credential word, up to its closing quote or the next white space.
ASSIGNED = (
    GIVING + r"(?:\"(?=[^\"\r\n]+\")[^\"\r\n]+|'(?=[^'\r\n]+')[^'\r\n]+|(?!&[A-Za-z0-9_]+=)[^\s\"'](?:(?!&[A-Za-z0-9_]+=|[.,;)\]}\"']+(?:\s|$))\S)*+)"
)
PASSWORD_WORDS = "(?i)(passw|passphrase|pwd|secret|credential)"
#: Values that stand for a credential or make one: variables, calls, masks.
PLACEHOLDERS = r"^[$<{%\[]|[(\[{]|^(.)\1*$|^[A-Za-z]+(\.[A-Za-z_]+)+$"
HARMLESS_WORDS = "(?i)(commit|sha|md5|hash|checksum|digest|revision|uuid|guid|example|version|order|phone|card|invoice|build)"
HARMLESS_PATHS = "(?i)(test|example|sample|fixture|mock|doc|lock)"
COMMON_WORDS = (
    "access account action address admin after agent alert array async asset auth base before block body board book build button cache call card cart "
    "category change chart check class client code color column comment common config connect content context control copy count create custom data date "
    "default delete detail device dialog document domain download edit email enable engine entity error event example export field file filter final first "
    "folder font form format from function group handler header history home host icon image import index info input install item join label language last "
    "layout level library license line link list load local lock login main manager map member menu message method mobile mode model module name network "
    "node note number object option order output package page panel parent part password path payment picture place player plugin point policy post print "
    "process product profile project property public query queue read record release remove report request reset response result return role route rule "
    "sample save schema screen script search section select server service session setting share sheet shop size source start state static status step store "
    "string style submit summary support switch system table task template test text theme this time title token tool total track type unit update upload url "
    "user value vector version video view widget window with word work write your"
).split()

FEATURES = ("length", "changes", "digits", "capitals", "variety", "covered", "hexadecimal", "known", "secret_near", "harmless_near", "harmless_path", "assigned", "password_near", "placeholder")


def features(value: Column, near: Column, path: Column, assigned: Column) -> dict[str, Column]:
    """The forest's inputs for a candidate, the words around it, its document's path and whether a credential word is given it."""
    length = F.length(value).cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    flag = lambda text, pattern: text.rlike(pattern).cast("double")
    rest = F.regexp_replace(F.lower(value), "|".join(sorted(COMMON_WORDS, key=len, reverse=True)), "")
    return dict(zip(FEATURES, (
        length, share("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"), share("[0-9]"), share("[A-Z]"),
        F.size(F.array_distinct(F.split(value, ""))) / length, 1 - F.length(rest) / length, flag(value, "^[0-9a-fA-F-]+$"),
        flag(value, f"^{KNOWN_BEGINNINGS}"), flag(near, SECRET_WORDS), flag(near, HARMLESS_WORDS), flag(path, HARMLESS_PATHS),
        assigned.cast("double"), flag(near, PASSWORD_WORDS), flag(value, PLACEHOLDERS),
    ), strict=True))


def _examples(draw: random.Random, n: int) -> list[tuple[str, str, bool, int]]:
    """One example of each form: ``(value, near, assigned, secret)``; all are made up."""
    letters, capitals, digits, hexadecimal = string.ascii_letters, string.ascii_uppercase, string.digits, "0123456789abcdef"
    some = lambda characters, least, most=0: "".join(draw.choices(characters, k=draw.randint(least, max(least, most))))
    word, packed = lambda: draw.choice(COMMON_WORDS), letters + digits + "+/"
    words = lambda joint, k: joint.join(word() for _ in range(k))
    sha, guid = some(hexadecimal, 64), "-".join(some(hexadecimal, k) for k in (8, 4, 4, 4, 12))
    plain = draw.choice(["the", "in and", "see of", "value is", "le de", "is to on"])
    secret = draw.choice(["token", "my secret", "api_key set", "password", "Authorization Bearer"])
    near = [
        (sha[:40], secret, 1), (sha[:32], secret, 1), (some(hexadecimal, 16, 64), secret, 1), (some(packed, 40), secret, 1), (some(packed, 24), secret, 1), (some(packed, 43), plain, 1),
        ("AKIA" + some(capitals + digits, 16), plain, 1), ("AKIA" + some(capitals + digits, 16), secret, 1),
        (draw.choice(["ghp_", "glpat-", "sk_live_", "npm_"]) + some(letters + digits, 43), plain, 1),
        (sha[:40], draw.choice(["commit", "sha1", "revision of", "checksum"]), 0), (sha, draw.choice(["sha256", "digest", "hash of", "md5"]), 0),
        (guid, draw.choice(["uuid", "id", "guid", "order"]), 0), (sha[:40], plain, 0),
        (f"{words('_', 3)}_{n}", plain, 0), (f"{words('_', 3)}_{n}", secret, 0), (f"{words('/', 3)}/v{n}", plain, 0), (f"{words('', 4)}{n}", plain, 0),
        (some(digits, 16), plain, 0), (some(digits, 19), draw.choice(["card", "phone", "invoice", "and"]), 0), (draw.choice(["x", "0", "abc", "1234"]) * 8 + "0", secret, 0),
    ]
    name = draw.choice(["token", "api_key", "key", "auth_token", "private_key"])
    password = draw.choice(["password", "passwd", "pwd", "my secret", "db_password"])
    mark = draw.choice("!@.%#$")
    given = [
        (f"{word().capitalize()}{n}", password, 1), (some(packed, 6, 15), password, 1), (some(packed, 8, 30), name, 1), (some(letters, 12, 30), name, 1),
        (some(letters, 8, 24), password, 1), (some(letters, 14, 30).lower(), name, 1), (some(letters, 8, 24).lower(), password, 1),
        (f"{word()}{mark}{word().capitalize()}{n}{mark}", password, 1), (some(packed, 4, 9) + mark + sha[:5], password, 1),
        (word().capitalize().translate(str.maketrans("oeai", "0341")) + sha[:2] + str(n), password, 1), (sha[:40], name, 1), (some(packed, 40), name, 1),
        (word(), password, 0), (word(), name, 0), (word().capitalize(), name, 0), (word().capitalize(), password, 0), (words("_", 2), name, 0), (words("_", 2), password, 0),
        (draw.choice(["required", "none", "null", "true", "false", "string", "always", "never", "unknown", "optional"]), draw.choice(["password", "key", "token", "secret"]), 0),
        (f"${{{word().upper()}}}", password, 0), (f"get_{word()}()", name, 0), (words(".", 2), name, 0), (draw.choice("*x.") * 8, password, 0), (str(n % 100), name, 0),
        (some(letters, 2, 7).lower(), name, 0),
    ]
    return [(v, w, False, y) for v, w, y in near] + [(v, w, True, y) for v, w, y in given]


def example_findings(spark: SparkSession, each: int = 150, seed: int = 3) -> DataFrame:
    """Labelled findings ``(value, near, path, assigned, secret)`` to start with; all are made up.

    Each form of credential and of harmless value is written ``each`` times, with characters and
    words drawn at random. Replace them by audited findings of your own where you can.
    """
    draw = random.Random(seed)
    rows = [
        {"value": value, "near": near, "path": "tests/fixtures" if n % 4 == 0 and not secret else "src/main", "assigned": assigned, "secret": secret}
        for n in range(each) for value, near, assigned, secret in _examples(draw, n)
    ]
    schema = "array<struct<value: string, near: string, path: string, assigned: boolean, secret: int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))


def fit(findings: DataFrame, trees: int = 25, depth: int = 8, seed: int = 5) -> RandomForestClassificationModel:
    """Train the forest on findings ``(value, near, path, assigned, secret)`` with ``secret`` 0 or 1."""
    inputs = F.array(*features(F.col("value"), F.col("near"), F.col("path"), F.col("assigned")).values())
    table = findings.na.drop().where("value != ''").select(F.col("secret").cast("double").alias("label"), array_to_vector(inputs).alias("features"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(table)


def forest_table(model: RandomForestClassificationModel) -> Column:
    """The forest as one constant: a list of trees, each a list of nodes.

    An inner node holds the feature it tests, the threshold and the nodes to go on with; a leaf has
    feature -1 and its vote in place of the threshold.
    """
    trees = []
    for tree in model.trees:
        nodes: list[dict] = []
        lines = iter(tree.toDebugString.strip().split("\n")[1:])

        def grow(nodes: list[dict] = nodes, lines: Iterator[str] = lines) -> int:
            words, at = next(lines).strip(" ()").split(), len(nodes)
            if words[0] == "Predict:":
                nodes.append({"f": -1, "t": float(words[1])})
                return at
            nodes.append({"f": int(words[2]), "t": float(words[4])})
            nodes[at]["low"] = grow()
            next(lines)  # the same test, reversed
            nodes[at]["high"] = grow()
            return at

        grow()
        trees.append(nodes)
    return F.from_json(F.lit(json.dumps(trees)), "array<array<struct<f: int, t: double, low: int, high: int>>>")


def forest_score(forest: Column, inputs: Column, depth: int) -> Column:
    """The share of trees that vote for a secret, by walking each tree down from its root."""

    def vote(tree: Column) -> Column:
        def step(at: Column, _: Column) -> Column:
            node = F.get(tree, at)
            return F.when(node["f"] < 0, at).when(F.get(inputs, node["f"]) <= node["t"], node["low"]).otherwise(node["high"])

        return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), step, lambda at: F.get(tree, at)["t"])

    return F.aggregate(forest, F.lit(0.0), lambda votes, tree: votes + vote(tree)) / F.size(forest)


def _pieces(text: Column, pattern: str, path: Column, forest: Column, depth: int) -> Column:
    """``text`` cut at its candidates: a list of ``(kept, value, given, score)``, in order.

    ``kept`` is the text since the candidate before, with the word and sign that give a value. The
    last piece has no value. Put together, all kept texts and values are the whole text.
    """
    cut = F.array(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")))

    def around(cut: Column) -> Column:
        return F.transform(cut["gaps"], lambda gap, i: F.struct(
            gap.alias("gap"), F.get(cut["hits"], i).alias("hit"), F.get(cut["gaps"], i + 1).alias("next"),
            F.coalesce(F.regexp_extract(F.get(cut["hits"], i), f"^{GIVING}[\"']?", 0), F.lit("")).alias("head")))

    def candidate(p: Column) -> Column:
        words = F.slice(F.concat(F.array(F.lit(""), F.lit("")), F.split(F.right(p["gap"], F.lit(60)), SEPARATORS)), -3, 3)
        near = F.concat_ws(" ", words, F.slice(F.split(F.left(p["next"], F.lit(60)), SEPARATORS), 1, 2))
        given = p["head"] != ""
        return F.struct(
            F.concat(p["gap"], p["head"]).alias("kept"), F.substring(p["hit"], F.length(p["head"]) + 1, F.length(p["hit"])).alias("value"),
            F.when(given, F.concat(F.right(p["gap"], F.lit(20)), p["head"])).otherwise(near).alias("near"), given.alias("given"))

    def measured(c: Column) -> Column:
        inputs = F.array(*features(c["value"], c["near"], path, c["given"]).values())
        return F.struct(c["kept"].alias("kept"), c["value"].alias("value"), c["given"].alias("given"), F.when(c["value"].isNotNull(), inputs).alias("inputs"))

    def judged(c: Column) -> Column:
        score = F.when(c["value"].isNotNull(), forest_score(forest, c["inputs"], depth))
        return F.struct(c["kept"].alias("kept"), c["value"].alias("value"), c["given"].alias("given"), score.alias("score"))

    found = F.flatten(F.transform(cut, around))
    return F.transform(F.transform(F.transform(found, candidate), measured), judged)


def _judged_text(text: Column, path: Column, model: RandomForestClassificationModel, least: float) -> Column:
    """The pieces of a text. A given value that is harmless as a whole is searched for long words of its own."""
    forest, depth = forest_table(model), max(tree.depth for tree in model.trees)

    def inside(p: Column) -> Column:
        harmless = p["given"] & (p["score"] < least) & p["value"].rlike(LONG_WORD) & p["value"].rlike(SEPARATORS)
        head = F.struct(p["kept"].alias("kept"), F.lit(None).cast("string").alias("value"), F.lit(False).alias("given"), F.lit(None).cast("double").alias("score"))
        return F.when(harmless, F.concat(F.array(head), _pieces(p["value"], LONG_WORD, path, forest, depth))).otherwise(F.array(p))

    return F.flatten(F.transform(_pieces(text, f"{ASSIGNED}|{LONG_WORD}", path, forest, depth), inside))


def with_findings(docs: DataFrame, model: RandomForestClassificationModel, text_col: str = "text", path_col: str = "source", name: str = "findings", least: float = 0.5) -> DataFrame:
    """Add ``name``: the text's credentials as a list of ``(place, value, score)``, in order.

    ``place`` is the index of the value's first character, from 0. Texts that are null, empty or
    without candidates have an empty list; a null path counts as unknown. Other columns pass
    unchanged; one called ``name`` is replaced.
    """
    text, path = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(path_col).cast("string"), F.lit(""))
    none = F.array().cast("array<struct<place: int, value: string, score: double>>")

    def add(state: Column, p: Column) -> Column:
        at = state["at"] + F.length(p["kept"])
        one = F.array(F.struct(at.alias("place"), p["value"].alias("value"), p["score"].alias("score")))
        found = F.when(p["score"] >= least, F.concat(state["found"], one)).otherwise(state["found"])
        return F.struct((at + F.coalesce(F.length(p["value"]), F.lit(0))).alias("at"), found.alias("found"))

    found = F.aggregate(_judged_text(text, path, model, least), F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return docs.withColumn(name, F.when(text.rlike(f"{ASSIGNED}|{LONG_WORD}"), found).otherwise(none))


def without_secrets(docs: DataFrame, model: RandomForestClassificationModel, text_col: str = "text", path_col: str = "source", least: float = 0.5) -> DataFrame:
    """Replace each credential by a mark, at the places where it was found; all rows and other columns stay.

    A null text stays null. The same word elsewhere in the text stays too, unless it is a finding there.
    """
    text, path = F.col(text_col), F.coalesce(F.col(path_col).cast("string"), F.lit(""))
    left = lambda p: F.concat(p["kept"], F.when(p["score"] >= least, F.lit(REMOVED)).otherwise(F.coalesce(p["value"], F.lit(""))))
    clean = F.array_join(F.transform(_judged_text(text, path, model, least), left), "")
    return docs.withColumn(text_col, F.when(text.rlike(f"{ASSIGNED}|{LONG_WORD}"), clean).otherwise(text))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents; they are named by their digest, never shown."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    found = with_findings(docs, fit(example_findings(spark))).select("doc_id", F.explode("findings").alias("f"))
    return found.select("doc_id", "f.place", F.length("f.value").alias("length"), F.sha2("f.value", 256).alias("value_sha256"), "f.score")
