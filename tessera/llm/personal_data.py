"""Finding and hiding personal data: patterns for strict formats, boosted trees for the rest.

Addresses, IP numbers, payment cards and international phone numbers in their standard
form are always taken.  Looser patterns propose further spans, such as national phone
numbers or addresses written with "at" and "dot".  Boosted trees judge each proposal by
its format and by the words before it, and a threshold per kind, set on examples kept
out of training, decides.

The trees become one column expression, so texts are worked off where they are read.
Positions count code points from 0, ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import filled, let

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,kind:int,end:int>>"
# Matches or spans of a text handled together, and the length of the parts into which it is cut to read spans.
BLOCK, PART = 256, 1024
_LOCAL = "[A-Za-z0-9._%+-]"
# A match can only begin where the one before ended or where a run of its characters does.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?=[0-9][ -]?[0-9])[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LOOSE_EMAIL = (rf"(?<!{_LOCAL})[A-Za-z0-9._%+-]{{1,64}}+ ?(?:\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]{{1,63}}+"
               r" ?(?:\(dot\)|\[dot\]|\bdot\b|\.) ?[A-Za-z]{2,12}\b")
# Any run of 7 to 19 digits, however grouped; the trees tell phone numbers from dates, prices and ids.
LOOSE_NUMBER = r"(?<![0-9A-Za-z])(?<![0-9][.,/-])\+?\(?[0-9](?:\)?[ ./-]{0,3}\(?[0-9]){6,18}(?![0-9A-Za-z])"
AMERICAN = r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$"
YEAR = r"(?<![0-9])(?:1[89]|20)[0-9]{2}(?![0-9])"
MONEY = r"(?:[$€£¥]|\b(?:USD|EUR|GBP)) ?$"
CONTACT_WORDS = r"(?i)\b(?:call|phone|tel|telephone|mobile|cell|fax|dial|reach|contact|write|mail|e-mail|email|whatsapp)\b"
CARD_WORDS = r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b"
OTHER_WORDS = r"(?i)\b(?:order|invoice|isbn|version|id|no|number|date|page|pages|serial|build|code|from|years?|score|ref)\b"

# Invented examples: words before a span, its format (# is a digit), and whether it is personal data.
_CONTACTS = ("please call ", "my phone: ", "tel. ", "you can reach me on ", "mobile ", "fax ")
_CARDS = ("card ", "paid by visa ", "my credit card is ")
_NEUTRAL = ("and then ", "he said ", "values ", "there were ")
_OTHERS = ("order no ", "invoice ", "isbn ", "version ", "ref ", "pages ", "from ", "serial number ")
_PRICES = ("now only $", "call now and pay € ", "it cost $")
# Formats that show a phone number by themselves, and those that need the words before them.
_PHONES = ("(###) ###-####", "###-###-####", "0### ######", "0#### ######", "0## #######", "(0##) #######", "0###/######")
_BARE_PHONES = ("###.###.####", "### ### ####", "#### ######", "### ### ## ##", "###-####", "### ####", "#### ####", "##########", "0##########",
                "0# ## ## ## ##", "## ## ## ##", "+## #######", "+### ### ####")
_CARD_NUMBERS = ("#### #### #### ####", "####-####-####-####", "#### ###### #####", "################")
_NO_NUMBERS = ("20##-0#-1#", "1#.0#.20##", "0#/1#/19##", "19##-19##", "19## - 20##", "20##-0#-1# 1#", "20##0#1#", "###-#-###-#####-#", "#.########",
               "##.######", "##-## ##-##", "# # # # # # # #", "###.###.###.###")
_WRITING = ("write to ", "my mail is ", "contact ", "email ")
_ADDRESSES = ("anna.b## (at) mail (dot) com", "user## at example dot org", "jo## [at] site.net", "info at firm dot com")
_NO_ADDRESSES = ("## at noon. The", "me at nine. Then", "them at home. We", "there at lunch. And")
EXAMPLES = (
    *((before, number, 1) for before in _CONTACTS for number in _PHONES + _BARE_PHONES),
    *((before, number, 1) for before in _NEUTRAL for number in _PHONES),
    *((before, number, 0) for before in _NEUTRAL for number in _BARE_PHONES + _CARD_NUMBERS),
    *((before, number, 0) for before in _OTHERS for number in _PHONES + _BARE_PHONES + _CARD_NUMBERS),
    *((before, number, 1) for before in _CARDS for number in _CARD_NUMBERS),
    *((before, number, 0) for before in _CONTACTS + _CARDS + _NEUTRAL + _OTHERS for number in _NO_NUMBERS),
    *((before, number, 0) for before in _PRICES for number in ("#######", "########", "##########", "### ### ###")),
    *((before, address, 1) for before in _WRITING + _NEUTRAL for address in _ADDRESSES),
    *((before, words, 0) for before in _WRITING + _NEUTRAL + _OTHERS for words in _NO_ADDRESSES))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items, so that work on growing lists stays in proportion to the items."""
    return let(items, lambda all: F.transform(F.sequence(F.lit(0), F.floor((F.size(all) - 1) / BLOCK)),
                                              lambda i: F.slice(all, i * BLOCK + 1, BLOCK)))


def running(values: Column, add, kind: str = "int") -> Column:
    """For each item of a short array, what ``add`` makes of 0 and all items before it."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("all"))
    return F.aggregate(values, start, lambda state, value: F.struct(
        add(state["at"], value).alias("at"), F.concat(state["all"], F.array(state["at"])).alias("all")), lambda state: state["all"])


def matches(text: Column, pattern: str, test=lambda hit: F.lit(True)) -> Column:
    """Matches of a pattern that pass a test of their text, with ``start``, ``end``, ``text`` and ``before``.

    They are those of a regular expression search.  ``before`` is the text since the second last match.
    """
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern).alias("gaps"))

    def placed(f: Column) -> Column:
        hits = F.transform(f["hits"], lambda hit, i: F.struct(
            hit.alias("text"), (F.char_length(F.get(f["gaps"], i)) + F.char_length(hit)).alias("size"),
            F.concat(F.coalesce(F.get(f["gaps"], i - 1), F.lit("")), F.coalesce(F.get(f["hits"], i - 1), F.lit("")), F.get(f["gaps"], i)).alias("before")))
        return let(in_blocks(hits), spans)

    def spans(blocks: Column) -> Column:
        plus = lambda at, size: at + size
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda at, hit: at + hit["size"]))
        return let(running(sizes, plus), lambda starts: F.flatten(F.transform(blocks, lambda block, i: block_spans(block, F.get(starts, i), plus))))

    def block_spans(block: Column, first: Column, plus) -> Column:
        starts = running(F.transform(block, lambda hit: hit["size"]), plus)
        placed = F.zip_with(block, starts, lambda hit, at: F.struct(
            (first + at + hit["size"] - F.char_length(hit["text"])).alias("start"), (first + at + hit["size"]).alias("end"), hit["text"], hit["before"]))
        return F.filter(placed, test)
    return F.when(F.size(found["hits"]) == 0, F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")).otherwise(let(found, placed))


def strict_spans(text: Column) -> Column:
    """Spans in standard formats: ``start``, ``kind`` (its place in ``KINDS``) and ``end``, in order."""
    size = lambda m: F.char_length(_digits(m["text"]))
    valid = {
        "email": (EMAIL, text.contains("@"), lambda m: F.lit(True)),
        "ip": (IP, F.lit(True), lambda m: F.forall(F.split(m["text"], r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))) <= 3)
               & F.forall(F.split(m["text"], r"\."), lambda x: F.coalesce(x.try_cast("int") <= 255, F.lit(False)))),
        "card": (CARD, F.lit(True), lambda m: size(m).between(14, 19) & F.call_function("luhn_check", _digits(m["text"]))),
        "phone": (PHONE, text.contains("+"), lambda m: size(m).between(10, 15))}

    def spans(kind: str) -> Column:
        pattern, possible, test = valid[kind]
        found = F.transform(matches(text, pattern, test), lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))
        return F.when(possible, found).otherwise(F.array().cast(SPANS))
    return F.array_sort(F.concat(*map(spans, KINDS)))


def proposals(text: Column) -> Column:
    """Loosely matched spans with ``features``, the figures that the trees judge."""
    def described(spans: Column, is_email: bool) -> Column:
        def one(m: Column) -> Column:
            before = F.right(m["before"], F.lit(30))
            digits = F.char_length(_digits(m["text"]))
            groups = F.regexp_count(m["text"], F.lit("[0-9]+"))
            last = F.char_length(F.regexp_extract(m["text"], "([0-9]+)[^0-9]*$", 1))
            first = F.char_length(F.regexp_extract(m["text"], "([0-9]+)", 1))
            marked = m["text"].rlike(r"\((?:at|dot)\)|\[(?:at|dot)\]|(?i) dot ")
            figures = [F.lit(is_email), digits, groups, first, last, m["text"].contains("("), m["text"].contains("-"), m["text"].contains("."), marked,
                       before.rlike(CONTACT_WORDS), before.rlike(CARD_WORDS), before.rlike(OTHER_WORDS), F.call_function("luhn_check", _digits(m["text"])),
                       m["text"].rlike(YEAR), m["text"].rlike(AMERICAN), m["text"].rlike(r"^\(?0"), before.rlike(MONEY)]
            kind = F.lit(0) if is_email else F.when(digits >= 13, 2).otherwise(3)
            return F.struct(m["start"].alias("start"), kind.alias("kind"), m["end"].alias("end"),
                            F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in figures]).alias("features"))
        return F.transform(spans, one)
    return F.concat(described(matches(text, LOOSE_EMAIL), True), described(matches(text, LOOSE_NUMBER), False))


class SpanModel:
    """Boosted trees over proposals, with the least score that each kind needs."""

    def __init__(self, trees: list[tuple[float, object]], thresholds: dict[int, float]):
        self.trees, self.thresholds = trees, thresholds

    def accepts(self, proposal: Column) -> Column:
        """Whether a proposal counts as personal data."""
        def walk(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(node.prediction())
            split = node.split()
            return F.when(F.get(proposal["features"], F.lit(split.featureIndex())) <= split.threshold(),
                          walk(node.leftChild())).otherwise(walk(node.rightChild()))
        score = reduce(lambda a, b: a + b, [weight * walk(root) for weight, root in self.trees])
        needed = F.element_at(F.create_map(*[F.lit(x) for pair in self.thresholds.items() for x in pair]), proposal["kind"])
        return score >= needed


def fit_span_model(spark: SparkSession, copies: int = 40, precision: float = 0.98) -> SpanModel:
    """Train on variants of ``EXAMPLES``; a quarter of them sets the thresholds instead.

    A kind's threshold is the lowest score above which at least ``precision`` of the
    examples kept out of training are personal data.
    """
    examples = spark.createDataFrame(EXAMPLES, "before string, format string, label int").coalesce(1)
    digits = lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("copy", "format", i), F.lit(10)).cast("string")).otherwise(c)
    rows = examples.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).withColumn(
        "text", F.concat(F.lit("It was so. "), "before", F.array_join(F.transform(F.split("format", ""), digits), ""), F.lit(" and more")))
    rows = rows.select("label", "copy", F.explode(proposals(F.col("text"))).alias("p")).select(
        F.col("label").cast("double"), "copy", "p.kind", array_to_vector("p.features").alias("features")).cache()
    model = GBTClassifier(maxIter=10, maxDepth=5, seed=1).fit(rows.where("copy % 4 != 0"))
    trees = [(weight, tree._java_obj.rootNode()) for weight, tree in zip(model.treeWeights, model.trees)]
    margin = vector_to_array("rawPrediction")[1] / 2
    tried = model.transform(rows.where("copy % 4 = 0")).select("kind", "label", margin.alias("score")).collect()
    rows.unpersist()
    thresholds = {}
    for kind in range(len(KINDS)):
        known = sorted((r.score, r.label) for r in tried if r.kind == kind)
        passing = [score for i, (score, _) in enumerate(known)
                   if sum(label for _, label in known[i:]) >= precision * len(known[i:])]
        thresholds[kind] = min(passing, default=float("inf")) - 1e-6
    return SpanModel(trees, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``strict_spans`` and ``spans`` (those and the accepted proposals that touch none of them).

    Spans have ``start``, ``kind`` and ``end`` and are sorted.  Null and empty texts have
    none.  All rows and other columns stay; columns of the added names are replaced.
    """
    rows = docs.withColumn("strict_spans", strict_spans(filled(text)))
    apart = lambda p: ~F.exists("strict_spans", lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"]))
    more = F.filter(proposals(filled(text)), lambda p: model.accepts(p) & apart(p))
    more = F.transform(more, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))
    return rows.withColumn("spans", F.array_sort(F.concat("strict_spans", more)))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, of the first one's kind."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def replaced(parts: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first = F.floor(start / PART).cast("int")
            some = F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1)
            return F.substring(F.array_join(some, ""), start - first * PART + 1, end - start)

        def block_text(block: Column, reached: Column) -> Column:
            # Each span continues where all before it end.
            ends = running(F.transform(block, lambda s: s["end"]), lambda at, end: F.greatest(at, end))
            return F.array_join(F.zip_with(block, ends, lambda s, end: let(F.greatest(end, reached), lambda at: F.when(
                s["start"] < at, F.lit("")).otherwise(F.concat(cut(at, s["start"]), F.get(names, s["kind"]))))), "")

        def joined(blocks: Column) -> Column:
            ends = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda s: s["end"])))
            return let(running(ends, lambda at, end: F.greatest(at, end)), lambda reached: F.array_join(
                F.transform(blocks, lambda block, i: block_text(block, F.get(reached, i))), ""))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(let(in_blocks(spans), joined), cut(last, F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)), replaced))


def count_spans(spans: Column, kind: str) -> Column:
    """Number of spans of one kind, as a long."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
