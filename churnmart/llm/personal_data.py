"""Personal data in texts: strict patterns, and boosted trees over looser candidates."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnmart.llm.frames import read_table
from churnmart.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Candidates at least this likely to be personal data are selected.
THRESHOLD = 0.9
#: Lines made up for training, half of them with personal data.
TRAINING_LINES = 4000
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails from the start of a run of digits fails from within it too, so only starts are tried.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a text must have to hold any candidate; most have neither.
AT_SIGN, DIGIT = re.compile(r"@|[(\[]at[)\]]", re.I), re.compile("[0-9]")
#: Looser forms: addresses with the signs spelt out, and any longer group of digits.
LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:\(at\)|\[at\]|@) ?[\w-]{1,63}"
                         r"(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z][\w-]{1,62})+", re.I)
LOOSE_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]|\.) ?[0-9]{1,3}){3}(?![\w.])", re.I)
LOOSE_NUMBER = re.compile(r"(?<![\w.,/-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?![\w/-]|[.,][0-9])")
CUES = {"email": ("mail", "contact", "write", "reach"), "ip": ("ip", "host", "server", "address"),
        "card": ("card", "visa", "credit", "pay"), "phone": ("phone", "tel", "call", "mobile", "fax", "ring")}
FEATURES = ("digits", "groups", "longest", "spelt", "brackets", "dashes", "slashes", "dots", "luhn", "first", "top_domain",
            "cue_email", "cue_ip", "cue_card", "cue_phone", "is_email", "is_ip", "is_card", "is_phone")
#: Ends of addresses that are common enough to speak for one.
TOP_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) if i % 2 == 0 else (int(d) * 2 - 9 if int(d) > 4 else int(d) * 2)
               for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all strict matches by start, then kind; of one kind they do not overlap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        # The local part reaches back to the last sign that cannot be in one.
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if not DIGIT.search(text):
        return found
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, list[float]]]:
    """Spans that may be personal data in another form, with features of their format and of the words before.

    Those that overlap a strict match are left out; one span can be proposed for two kinds.
    """
    found, has_at, has_digit = [], AT_SIGN.search(text), DIGIT.search(text)
    for kinds, pattern in ((("email",), LOOSE_EMAIL), (("ip",), LOOSE_IP), (("card", "phone"), LOOSE_NUMBER)):
        for m in pattern.finditer(text) if (has_at if pattern is LOOSE_EMAIL else has_digit) else ():
            if any(start < m.end() and end > m.start() for _, start, end in taken):
                continue
            form, before = m[0].lower(), text[max(0, m.start() - 30):m.start()].lower()
            number = re.sub(r"\D", "", form)
            groups = re.findall(r"\d+", form)
            shape = [len(number), len(groups), max(map(len, groups), default=0),
                     len(re.findall(r"[(\[](?:at|dot|\.)[)\]]", form)), form.count("("), form.count("-"), form.count("/"),
                     form.count("."), luhn(number) if number.isascii() and number else 0, int(number[0]) if number else -1,
                     form.rsplit(".")[-1].split()[-1].strip(")]") in TOP_DOMAINS]
            cues = [any(re.search(rf"\b{w}", before) for w in CUES[k]) for k in KINDS]
            found += [(kind, *m.span(), [float(x) for x in (*shape, *cues, *(kind == k for k in KINDS))]) for kind in kinds]
    return found


def training_lines(count: int = TRAINING_LINES, seed: int = 0) -> Iterator[tuple[str, str | None]]:
    """Made-up lines with one item each, and the kind of personal data that it is, or None."""
    draw = random.Random(seed)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randint(3, 8)))

    def card() -> str:
        body = draw.choice("3456") + number(14)
        full = next(body + d for d in "0123456789" if luhn(body + d))
        return draw.choice(["/", " / ", "."]).join(full[i:i + 4] for i in range(0, 16, 4))

    for i in range(count):
        if i % 2:
            kind = draw.choice(KINDS)
            at, dot = draw.choice([("(at)", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" [at] ", ".")])
            item = {"email": lambda: f"{word()}.{word()}{at}{word()}{dot}{draw.choice(TOP_DOMAINS)}",
                    "ip": lambda: draw.choice(["[.]", "(.)", "[dot]"]).join(str(draw.randint(1, 255)) for _ in range(4)),
                    "card": card,
                    "phone": lambda: draw.choice(["({}) {}-{}", "{}-{}-{}", "({}){}-{}"]).format(number(3), number(3), number(4))
                    }[kind]()
            cue = draw.choice([draw.choice(CUES[kind]), word()])
        else:
            kind, cue = None, draw.choice(["order", "total", "version", "page", "id", word()])
            item = draw.choice([
                lambda: f"20{number(2)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", lambda: number(draw.randint(7, 19)),
                lambda: f"{word()} at {word()}. {word().title()}", lambda: f"{number(4)}/{number(4)}/{number(2)}",
                lambda: f"{number(3)} {number(3)} {number(3)}", lambda: f"{number(4)}-{number(4)}", lambda:
                f"{number(2)}.{number(2)}.{number(4)}", lambda: f"{number(5)} - {number(5)}"])()
        yield f"{word()} {cue} {item} {word()}", kind


def fit_candidates(spark: SparkSession, count: int = TRAINING_LINES) -> PipelineModel:
    """Boosted trees that tell personal data from its features, and a calibration on lines they have not seen."""
    rows = [(i % 4 == 3 or i % 4 == 2, float(kind == proposed), *features)
            for i, (line, kind) in enumerate(training_lines(count))
            for proposed, _, _, features in candidates(line, strict_spans(line))]
    frame = spark.createDataFrame(rows, ["later", "label", *FEATURES]).repartition(2).cache()
    trees = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             GBTClassifier(maxIter=12, maxDepth=4, seed=0)]).fit(frame.where("not later"))
    chance = vector_to_array("probability")[1]
    held = trees.transform(frame.where("later")).select("label", chance.alias("chance"))
    fitted = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="calibrated").fit(held)
    frame.unpersist()
    return PipelineModel([*trees.stages, fitted])


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its strict matches and those that the trees add.

    ``strict`` and ``added`` are arrays of (start, rank, kind, stop) in code
    points, stop exclusive. Added spans never overlap strict ones; where two
    kinds are selected for a span, the likelier is kept. Null and empty texts
    have none.
    """
    spark = docs.sparkSession
    span = "struct<start: int, rank: int, kind: string, stop: int>"
    kind = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("stop", pa.int32())])
    proposed = pa.struct([("span", kind), ("features", pa.list_(pa.float64()))])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = lambda k, a, b: {"start": a, "rank": KINDS.index(k), "kind": k, "stop": b}
        for batch in batches:
            strict, loose = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = strict_spans(text)
                strict.append([packed(*s) for s in spans])
                loose.append([{"span": packed(*c[:3]), "features": c[3]} for c in candidates(text, spans)])
            yield pa.record_batch([batch.column(0), pa.array(strict, pa.list_(kind)), pa.array(loose, pa.list_(proposed))],
                                  ["doc_id", "strict", "loose"])

    found = docs.select("doc_id", "text").mapInArrow(
        searched, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, strict array<{span}>, "
                  f"loose array<struct<span: {span}, features: array<double>>>")
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    each = found.select("row", F.explode("loose").alias("c")).select(
        "row", "c.span", *[F.col("c.features")[i].alias(name) for i, name in enumerate(FEATURES)])
    model = fit_candidates(spark)
    scored = PipelineModel(model.stages[:-1]).transform(each).withColumn("chance", vector_to_array("probability")[1])
    chosen = model.stages[-1].transform(scored).where(F.col("calibrated") >= threshold)
    best = chosen.groupBy("row", "span.start", "span.stop").agg(F.max_by("span", "chance").alias("span"))
    added = best.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("added"))
    return found.join(added, "row", "left").select(
        "doc_id", "strict", F.coalesce("added", F.array().cast(f"array<{span}>")).alias("added"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of ``documents``: strict matches by kind, their digest, and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(written(F.col("strict")).cast("binary"), 256)
                        .alias("base_sha256"), written(F.array_sort(F.concat("strict", "added"))).alias("spans"))
