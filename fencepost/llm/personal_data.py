"""Personal data in texts: fixed formats, and look-alikes judged by boosted trees.

E-mail and network addresses, payment cards and international phone numbers are
always reported.  Beyond them, generous generators propose anything that looks
like an address, a bank account or a long number.  Boosted trees weigh the form
of a proposal and the words before it.  They learn from a small set of labelled
examples and from proposals of the same corpus whose surroundings or check-sum
tell what they are; a threshold per generator, set for precision on proposals
that the trees have not seen, selects what is redacted too.

Everything runs as DataFrame expressions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.expressions import bind, columns, cut_up, matches, part, running
from fencepost.llm.texts import read_documents
from fencepost.session import run_folder

KINDS = ("email", "ip", "card", "phone")
#: The formats.  Possessive repeats and the look-behinds spare the engine
#: restarts inside a run of letters or digits; they match the same spans.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9](?:[ ().-]*+[0-9])++"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
VALID_IP = rf"^(?:{IP_PART}\.){{3}}{IP_PART}$"

#: What the generators propose.
PROPOSED = {
    "address": (r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++ ?(?:@|\[at\]|\(at\)) ?[\p{L}0-9-]++"
                r"(?: ?(?:\.|\[dot\]|\(dot\)) ?[\p{L}0-9-]++)*+"),
    "account": r"(?<![\p{L}0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}0-9])",
    "number": r"(?<![0-9])[+(]{0,2}[0-9](?:[ ().:/-]{0,2}[0-9]){6,}+"}
#: Words that tell what the next number is, in English, German, French and Spanish.
CONTEXT = {
    "call": r"(?:tele)?phone|tel|mobile|cell|call|fax|whatsapp|telefon|handy|anruf|téléphone|portable|appele[rz]|teléfono|móvil|llam[ae]r?",
    "pay": r"account|acct|iban|routing|sort code|konto(?:nummer)?|compte|cuenta",
    "identity": r"ssn|social security|passport|national insurance|tax id|born|birth|driv\w+ licen[cs]e|reisepass|geboren|passeport|née?|pasaporte|dni",
    "other": r"order|invoice|isbn|issn|doi|version|serial|tracking|item|part|build|ref(?:erence)?|ticket|sku|model|rechnung|bestellung|commande|facture|pedido|factura"}
CONTEXT_LENGTH = 40
#: Beyond the end of any text.
NOWHERE = 1 << 40
#: Forms of national phone numbers and of social security numbers, and of addresses spelled to hide them.
NATIONAL = (r"^(?![0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})(?:\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}"
            r"|\(?0[0-9]{1,4}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,4})$")
IDENTITY = r"^(?!000|666|9)[0-9]{3}([ -])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}$"
SPELLED = (r"^\S+(?: ?(?:\[at\]|\(at\)) ?| @ ?|@ )[\p{L}0-9-]++(?:(?:\.| ?(?:\[dot\]|\(dot\)) ?)[\p{L}0-9-]++)++$")
SPELLED_END = r"[.\])] ?\p{L}{2,}$"
FEATURES = ["is_number", "length", "digits", "letters", "separators", "plus", "brackets", "dots", "glued_before", "glued_after",
            "national", "identity_form", "spelled", "account_valid", *CONTEXT]
#: Examples, made up: whether they are personal, beginnings, and what may follow each.
EXAMPLES = (
    (1, ("Call me on ", "Phone: ", "My mobile is ", "tel. ", "Reach us at ", "", "Telefon "),
     ("(555) 010-4477", "555-010-4478", "555.010.4479", "020 7946 0018", "0171 555 0123", "030/5550 1234", "06 12 34 56 78")),
    (1, ("Phone: ", "call ", "Fax "), ("5550104477", "02079460018", "555-0104", "0612345678")),
    (1, ("SSN ", "social security number: ", "", "Hers is "), ("219-09-9999", "457-55-5462", "078 05 1120")),
    (1, ("Passport no. ", "born on ", "Date of birth: "), ("533380006", "14.03.1985", "1985-03-14", "03/14/1985")),
    (1, ("Account number ", "acct: ", "Konto "), ("12345678", "0012 3456 78", "000123456789", "4400123456789016")),
    (1, ("", "IBAN ", "Pay to "), ("DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR1420041010050500013M02606")),
    (1, ("", "Write to ", "Contact: "), ("jane [at] example [dot] com", "joe(at)example.org", "info @ example.net", "max.m [at] mail.example.de")),
    (0, ("Order ", "Invoice no. ", "Tracking: ", "serial ", "ref. ", "Part "),
     ("555-010-4477", "12345678", "219-09-9999", "0012 3456 78", "4400123456789016", "020 7946 0018")),
    (0, ("", "There were ", "It says "), ("4400123456789016", "12345678", "5550104477", "1234567", "31415926535897", "2024-03-15 10:22", "15.03.2024 10:22",
                                          "978-0-306-40615-7", "0-306-40615-2", "1999-2004", "10:22:33.123456", "300.400.500.600")),
    (0, ('token = "a', "x", "id_"), ("5550104477f", "12345678", "219099999e", "555-010-4477")),
    (0, ("", "Item "), ("DE12 3704 0044 0532 0130 00", "AB12CDEF34567890", "XK49ABCD12345678")),
    (0, ("", "Meet "), ("me @ noon", "you @ home. Bring cake", "@Override", "us@ten", "a @ b")))


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the check-sum of payment cards."""
    def part(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, i, F.lit(1))) - 48
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), part) % 10 == 0


def account_valid(number: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97, letters counting from 10."""
    def part(total: Column, i: Column) -> Column:
        sign = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(sign < 58, total * 10 + sign - 48).otherwise(total * 100 + sign - 55) % 97
    bare = F.regexp_replace(number, " ", "")
    turned = F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4))
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), part) == 1


def format_spans(text: Column) -> Column:
    """Spans of the four formats, by kind and then by place."""
    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    def card(value: Column) -> Column:
        return F.length(digits(value)).between(13, 19) & luhn_valid(digits(value))

    valid = {"email": (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
             "ip": (IP, text.rlike(r"[0-9]\.[0-9]"), lambda v: v.rlike(VALID_IP)),
             "card": (CARD, text.rlike(r"[0-9](?:[ -]?[0-9]){12}"), card),
             "phone": (PHONE, F.contains(text, F.lit("+")), lambda v: F.length(digits(v)).between(9, 15))}
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")

    def spans(kind: str) -> Column:
        pattern, possible, passes = valid[kind]
        kept = F.filter(matches(text, pattern), lambda m: passes(m["value"]))
        named = F.transform(kept, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(possible, named).otherwise(none)

    return F.concat(*map(spans, KINDS))


def proposals(text: Column) -> Column:
    """Spans that the generators propose, with the text just before and after each."""
    possible = {"address": text.rlike(r"@|[\[(]at[\])]"), "account": text.rlike(r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"),
                "number": text.rlike(r"[0-9](?:[ ().:/-]{0,2}[0-9]){6}")}
    none = F.array().cast("array<struct<generator:string,value:string,start:bigint,end:bigint,before:string,after:string>>")

    def with_context(generator: str, pieces: Column):
        return lambda m: F.struct(
            F.lit(generator).alias("generator"), m["value"].alias("value"), m["start"].alias("start"), m["end"].alias("end"),
            part(pieces, F.greatest(m["start"] - CONTEXT_LENGTH, F.lit(0)), m["start"]).alias("before"),
            part(pieces, m["end"], m["end"] + 1).alias("after"))

    def build(generator: str, pattern: str) -> Column:
        return bind(cut_up(text), lambda pieces: F.transform(matches(text, pattern), with_context(generator, pieces)))

    return F.concat(*[F.when(possible[g], build(g, p)).otherwise(none) for g, p in PROPOSED.items()])


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``.

    All are put in order once.  Then a span is apart if the others that start
    before it have ended, and the next one starts after it.
    """
    def later(a: Column, b: Column) -> Column:
        return F.greatest(a, b)

    def chosen(ordered: Column, ended: Column, ahead: Column) -> Column:
        def free(entry: Column, i: Column) -> Column:
            return (entry["place"] >= 0) & (F.get(ended, i) <= entry["start"]) & (NOWHERE - F.get(ahead, F.size(ordered) - i - 1) >= entry["end"])
        return F.transform(F.filter(ordered, free), lambda entry: F.get(spans, entry["place"]))

    def with_reach(ordered: Column) -> Column:
        ended = running(F.transform(ordered, lambda e: F.when(e["place"] < 0, e["end"]).otherwise(0)), later)
        ahead = running(F.reverse(F.transform(ordered, lambda e: F.when(e["place"] < 0, NOWHERE - e["start"]).otherwise(0))), later)
        return bind(ended, lambda x: bind(ahead, lambda y: chosen(ordered, x, y)))

    def placed(array: Column, own: bool) -> Column:
        return F.transform(array, lambda s, i: F.struct(s["start"].alias("start"), s["end"].alias("end"), (i if own else F.lit(-1)).alias("place")))

    return F.when(F.size(others) == 0, spans).otherwise(bind(F.sort_array(F.concat(placed(spans, True), placed(others, False))), with_reach))


def proposal_features(proposed: DataFrame) -> DataFrame:
    """Numbers that describe the format of each proposal and the words before it."""
    def count(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)).cast("double")

    def form(pattern: str) -> Column:
        return F.col("value").rlike(pattern).cast("double")

    context = {name: F.col("before").rlike(rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})[^0-9!?\n]{{0,20}}$").cast("double")
               for name, words in CONTEXT.items()}
    return proposed.withColumns({
        "is_number": (F.col("generator") == "number").cast("double"), "length": F.length("value").cast("double"),
        "digits": count("[0-9]"), "letters": count(r"\p{L}"), "separators": count("[ :/-]"), "plus": count(r"\+"),
        "brackets": count(r"[\[\]()]"), "dots": count(r"\."),
        "glued_before": F.col("before").rlike(r"[\p{L}0-9_=\"]$").cast("double"),
        "glued_after": F.col("after").rlike(r"[\p{L}0-9_\"]").cast("double"),
        "national": (F.regexp_count("value", F.lit("[0-9]")).between(9, 12) & F.col("value").rlike(NATIONAL)).cast("double"),
        "identity_form": form(IDENTITY), "spelled": form(SPELLED) * form(SPELLED_END),
        "account_valid": F.when(F.col("generator") == "account", account_valid(F.col("value"))).otherwise(False).cast("double")} | context)


def evidence() -> Column:
    """1 or 0 for a described proposal that is personal or not by its surroundings, check-sum or form, else null."""
    named = (((F.col("call") == 1) & F.col("digits").between(7, 15)) | (F.col("pay") == 1)
             | ((F.col("identity") == 1) & (F.col("digits") <= 12)))
    number = (F.when((F.col("glued_before") + F.col("glued_after") + F.col("other")) > 0, 0.0)
              .when(named | (F.col("identity_form") == 1), 1.0).when(F.col("national") == 0, 0.0))
    return (F.when(F.col("generator") == "number", number).when(F.col("generator") == "account", F.col("account_valid"))
            .otherwise(F.col("spelled")))


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The proposals in ``EXAMPLES``, with their labels."""
    texts = [F.struct(F.lit(float(label)).alias("label"), F.lit(beginning + value).alias("text"))
             for label, beginnings, values in EXAMPLES for beginning in beginnings for value in values]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*texts))).select("label", F.inline(proposals(F.col("text"))))


def told_proposals(described: DataFrame) -> DataFrame:
    """All different proposals that have evidence, those with the same description in one row.

    ``stands_for`` counts them.  One value in four is ``held_back``, by a hash.
    A value counts once, with the best evidence that any of its places gives.
    """
    return (described.select("generator", "value", F.struct(evidence().alias("label"), *FEATURES).alias("seen"))
            .groupBy("generator", "value").agg(F.max("seen").alias("seen")).where("seen.label IS NOT NULL")
            .select("generator", (F.pmod(F.xxhash64("value"), F.lit(4)) == 0).alias("held_back"), "seen.*")
            .groupBy("generator", "held_back", "label", *FEATURES).agg(F.count("*").cast("double").alias("stands_for")))


def select_proposals(found: DataFrame, precision: float = 0.98) -> DataFrame:
    """``row_id, extra``: the proposals outside the fixed formats that boosted trees select, by row.

    The trees learn from the labelled examples and from all proposals of the
    corpus that have evidence; they see descriptions only, so equal ones are one
    row with the weight of all.  One proposal in four is held back to set
    each generator's threshold: the lowest score from which ``precision`` of the
    held-back proposals are personal.
    """
    spark = found.sparkSession
    described = proposal_features(found.where(F.size("proposed") > 0).select("row_id", F.inline(apart(F.col("proposed"), F.col("base")))))
    folder = run_folder(spark, "told-proposals")
    told_proposals(described).write.parquet(folder)
    told = spark.read.parquet(folder)
    totals = told.groupBy("label").agg(F.sum("stands_for").alias("proposals"), F.count("*").alias("rows")).collect()
    # Together, those of either label weigh as much as the examples.
    weight = F.lit(1.0)
    for total in totals:
        weight = F.when(F.col("label") == total["label"], min(1.0, 150 / total["proposals"])).otherwise(weight)
    examples = proposal_features(labelled_examples(spark)).select(
        "generator", (F.pmod(F.xxhash64("before", "value"), F.lit(4)) == 0).alias("held_back"), "label", *FEATURES,
        F.lit(1.0).alias("stands_for"), F.lit(1.0).alias("weight"))
    taught = examples.union(told.withColumn("weight", F.col("stands_for") * weight))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # The trees take many passes, so small tables get few tasks.
    known = assembler.transform(taught).coalesce(2 + sum(total["rows"] for total in totals) // 20_000).cache()
    trees = GBTClassifier(maxIter=10, maxDepth=5, seed=7, weightCol="weight").fit(known.where("NOT held_back"))

    def scored(frame: DataFrame) -> DataFrame:
        return trees.transform(frame).withColumn("score", F.round(vector_to_array("probability")[1], 2))

    by_score = scored(known.where("held_back")).groupBy("generator", "score").agg(
        F.sum(F.col("label") * F.col("stands_for")).alias("right_ones"), F.sum("stands_for").alias("all_ones"))
    by_score.createOrReplaceTempView("held_back_scores")
    thresholds = {r["generator"]: r["least"] for r in spark.sql(f"""
        SELECT generator, min(score) AS least FROM (
            SELECT generator, score, sum(right_ones) OVER w / sum(all_ones) OVER w AS share FROM held_back_scores
            WINDOW w AS (PARTITION BY generator ORDER BY score DESC))
        WHERE share >= {precision} AND score > 0.5 GROUP BY generator""").collect()}
    passes = F.lit(False)
    for generator, least in thresholds.items():
        passes = passes | ((F.col("generator") == generator) & (F.col("score") >= least))
    return (scored(assembler.transform(described)).where(passes)
            .groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct(F.col("generator").alias("kind"), "start", "end"))).alias("extra")))


def find_personal_data(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """``document, base, extra`` for each row of ``docs``.

    ``document`` holds the ``carried`` columns of the row (all of them unless
    told otherwise), ``base`` the spans of the fixed formats and ``extra`` the
    proposals that the trees select.  A span is ``kind, start, end`` in code
    points, end exclusive.  A missing or empty text has no spans; repeated rows
    each keep their row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    table = run_folder(docs.sparkSession, "personal-data")
    # Written once: the model is fitted to, and applied to, the same spans, and the row numbers hold.
    (docs.select(F.struct(*(docs.columns if carried is None else carried)).alias("document"), columns(text=text))
     .select("document", columns(base=format_spans(F.col("text")), proposed=proposals(F.col("text"))))
     .withColumn("row_id", F.monotonically_increasing_id()).write.parquet(table))
    found = docs.sparkSession.read.parquet(table)
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return (found.join(select_proposals(found.drop("document")), "row_id", "left")
            .select("document", "base", F.coalesce("extra", none).alias("extra")))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, as in ``[EMAIL]``."""
    def rebuilt(pieces: Column, ordered: Column, reached: Column) -> Column:
        """``reached`` tells where the spans up to each one end."""
        def piece(s: Column, i: Column) -> Column:
            at = F.coalesce(F.get(reached, i - 1), F.lit(0).cast("long"))
            return F.concat(part(pieces, at, s["start"]),
                            F.when(s["end"] > at, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
        rest = part(pieces, F.element_at(reached, -1), F.length(text).cast("long"))
        return F.concat(F.array_join(F.transform(ordered, piece), ""), rest)

    def ends(ordered: Column) -> Column:
        return running(F.transform(ordered, lambda s: s["end"]), lambda a, b: F.greatest(a, b))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(
        bind(cut_up(text), lambda pieces: bind(ordered, lambda o: bind(ends(o), lambda reached: rebuilt(pieces, o, reached)))))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in their text replaced by its kind."""
    found = find_personal_data(docs)
    text = redacted(F.col("document.text"), F.concat("base", "extra"))
    return found.select(*[text.alias("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of their places, and all spans."""
    found = find_personal_data(read_documents(spark, data_dir), carried=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("document.doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "extra")).alias("spans"))
