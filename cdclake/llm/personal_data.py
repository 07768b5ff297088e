"""Personal data in texts: fixed patterns, and identifiers found by their context.

``base_spans`` finds e-mail and IP addresses, card and phone numbers.  These are
the seeds of a bootstrap: the words before and after them become patterns, a
pattern is worth as much as the share of identifiers it surrounds that are known
to be personal, and other identifiers are judged by the patterns around them,
which in turn re-values the patterns.  A few rounds over the table of patterns
and identifiers spread the evidence; identifiers above ``ACCEPTED`` become
``id`` spans.  All of it is DataFrame functions.

Positions are code points, ends exclusive.  A NULL text is empty.  Equal texts
count once as evidence and get equal spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.session import materialize, run_dir

KINDS = ("email", "ip", "card", "phone", "id")
ROUNDS = 4
ACCEPTED = 0.8
#: A pattern seen around fewer different identifiers says nothing.
LEAST_SUPPORT = 3
#: Matches of a text whose positions are added up together.
RUN = 256

SPANS = "array<struct<start:int,kind:int,end:int>>"

# Java matches a repeated group by recursion, which a long enough text overflows.
# Separators that join two parts are therefore first replaced, one for one, by a
# mark of their own; each pattern is then a plain run of characters.
MARK = "\x01"
LABEL, LOCAL = "A-Za-z0-9-", "A-Za-z0-9._%+-"
EMAIL = f"(?:\\G|(?<![{MARK}{LOCAL}]))[{MARK}{LOCAL}]++@[{LABEL}]++{MARK}[{MARK}{LABEL}]++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = f"[0-9][0-9{MARK}]+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IDENTIFIER = "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"


def _marked(text: Column, separator: str, joined: str) -> Column:
    """``text`` with each ``separator`` between two ``joined`` characters marked; no character moves."""
    return F.regexp_replace(F.translate(text, MARK, "\x02"), f"(?<=[{joined}]){separator}(?=[{joined}])", MARK)


def _ranges(text: Column, pattern: str, kind: str, valid) -> Column:
    """Spans of the matches for which ``valid`` holds."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), valid(match).alias("valid")))
    number, empty = KINDS.index(kind), F.array().cast(SPANS)

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + step["size"]).alias("end"))
        return F.struct((start + step["size"]).alias("at"), F.when(step["valid"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def placed(runs: Column) -> Column:
        """The runs' spans, moved by the sizes of the runs before."""
        starts = F.aggregate(runs, F.array(F.lit(0)), lambda at, run: F.concat(at, F.array(F.element_at(at, -1) + run["at"])))
        return _bound(starts, lambda at: F.flatten(F.transform(runs, lambda run, i: F.transform(run["spans"], lambda s: F.struct(
            (s["start"] + F.get(at, i)).alias("start"), s["kind"].alias("kind"), (s["end"] + F.get(at, i)).alias("end"))))))

    # adding to an array copies it, so positions are first added up within runs of bounded length
    walk = lambda run: F.aggregate(run, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add)
    return _bound(steps, lambda all_: F.when(F.size(all_) > 0, _bound(F.transform(_runs(all_), walk), placed)).otherwise(empty))


def _bound(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _runs(items: Column) -> Column:
    """A filled array cut into arrays of ``RUN`` items."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / RUN).cast("int")), lambda k: F.slice(items, k * RUN + 1, F.lit(RUN)))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    digits = F.reverse(_digits(match))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    fits = F.length(digits).between(14, 19)
    return F.when(fits, F.aggregate(F.sequence(F.lit(0), F.least(F.length(digits), F.lit(19)) - 1), F.lit(0), add) % 10 == 0).otherwise(False)


def base_spans(text: Column) -> Column:
    """Sorted spans of the four fixed kinds; a failing match is dropped."""
    text, none = F.coalesce(text, F.lit("")), F.array().cast(SPANS)
    email = F.when(F.contains(text, F.lit("@")), _ranges(_marked(text, r"\.", LABEL), EMAIL, "email", lambda m: F.lit(True))).otherwise(none)
    numbers = [_ranges(text, IP, "ip", lambda m: m.rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$")),
               _ranges(_marked(text, "[ -]", "0-9"), CARD, "card", _luhn),
               F.when(F.contains(text, F.lit("+")), _ranges(text, PHONE, "phone", lambda m: F.length(_digits(m)).between(10, 15))).otherwise(none)]
    return F.array_sort(F.concat(email, F.when(text.rlike("[0-9]"), F.concat(*numbers)).otherwise(none)))


def _identifiers(text: Column, base: Column) -> Column:
    """Runs of letters and digits, four digits at least, that touch no base span."""
    found = _ranges(text, IDENTIFIER, "id", lambda m: F.length(_digits(m)) >= 4)
    touches = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def free(run: Column, spans: Column) -> Column:
        """Identifiers of a run that touch no span; only spans along the run are looked at."""
        reach = F.struct(F.element_at(run, 1)["start"].alias("start"), F.element_at(run, -1)["end"].alias("end"))
        return _bound(F.filter(spans, lambda b: touches(b, reach)), lambda near: F.filter(run, lambda c: ~F.exists(near, lambda b: touches(b, c))))

    both = F.struct(found.alias("found"), base.alias("base"))
    return _bound(both, lambda x: F.when(F.size(x["found"]) > 0, F.flatten(F.transform(_runs(x["found"]), lambda run: free(run, x["base"]))))
                  .otherwise(F.array().cast(SPANS)))


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``base`` and ``spans`` (all spans): arrays of ``start, kind, end``, sorted.

    ``kind`` is an index into ``KINDS``.  These columns replace equally named ones.
    """
    folder = run_dir(docs.sparkSession, "personal-data")
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("base", "spans")]
    texts = docs.select(*names, *([] if "text" in names else ["text"]))
    numbered = F.coalesce(F.col("text").rlike("[0-9]"), F.lit(False))
    marked = texts.where(numbered).withColumn("base", base_spans(F.col("text")))
    marked = marked.withColumn("__ids", _identifiers(F.col("text"), F.col("base")))
    # texts without identifiers join nothing; a hash of the whole row spreads them
    lone = F.xxhash64(*[c for c in marked.columns if c not in ("base", "__ids")]).cast("string")
    key = F.md5(F.col("text").cast("binary"))
    marked = marked.withColumn("__key", F.when(F.size("__ids") > 0, key).otherwise(lone))
    # texts without a digit hold no identifier and may only add evidence, so their text is never shuffled
    plain = texts.where(~numbered).withColumn("base", base_spans(F.col("text")))
    spans = marked.select("text", F.concat("base", "__ids").alias("all")).unionByName(plain.select("text", F.col("base").alias("all")))
    seen = spans.where(F.size("all") > 0).select(key.alias("key"), F.inline(_contexts(F.col("text"), F.array_sort("all"))))
    around = materialize(seen.distinct(), f"{folder}/seen")
    accepted = _bootstrap(around, folder)
    more = around.where(F.col("span.kind") == KINDS.index("id")).join(accepted, "value").groupBy("key").agg(F.collect_set("span").alias("__more"))
    out = marked.join(more.withColumnRenamed("key", "__key"), "__key", "left")
    all_spans = F.array_sort(F.concat("base", F.coalesce("__more", F.array().cast(SPANS))))
    return out.select(*names, "base", all_spans.alias("spans")).unionByName(plain.select(*names, "base", F.col("base").alias("spans")))


def _contexts(text: Column, spans: Column) -> Column:
    """``span``, ``value`` and the nearest words ``before`` and ``after`` it on its line, for each of the sorted spans."""
    def along(run: Column) -> Column:
        # finding a place in a text means walking up to it, so each run has its own piece of the text
        first = F.greatest(F.element_at(run, 1)["start"] - 40, F.lit(0))
        last = F.array_max(F.transform(run, lambda s: s["end"])) + 40
        piece = F.struct(F.substring(text, first + 1, last - first).alias("text"), first.alias("first"))
        return _bound(piece, lambda p: F.transform(run, lambda s: _context(p["text"], s, s["start"] - p["first"], s["end"] - p["first"])))

    return _bound(spans, lambda all_: F.flatten(F.transform(_runs(all_), along)))


def _context(text: Column, span: Column, start: Column, end: Column) -> Column:
    before = F.substring(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40)))
    after, word = F.substring(text, end + 1, F.lit(40)), r"\p{L}+"
    return F.struct(span.alias("span"), F.substring(text, start + 1, end - start).alias("value"),
                    F.lower(F.regexp_extract(before, rf"({word})[^\p{{L}}\n]*$", 1)).alias("before"),
                    F.lower(F.regexp_extract(after, rf"^[^\p{{L}}\n]*({word})", 1)).alias("after"))


def _bootstrap(around: DataFrame, folder: str) -> DataFrame:
    """``value`` of each identifier that the patterns around it show to be personal."""
    sides = F.explode(F.array(F.struct(F.lit("before").alias("side"), F.col("before").alias("word")),
                              F.struct(F.lit("after").alias("side"), F.col("after").alias("word")))).alias("pattern")
    seed = (F.col("span.kind") != KINDS.index("id")).cast("double")
    links = around.select("value", seed.alias("seed"), sides).where("pattern.word <> ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    links = materialize(links.withColumn("worth", F.col("seed")), f"{folder}/links0")
    for k in range(1, ROUNDS + 1):
        # the extra count keeps every pattern below certainty
        patterns = links.groupBy("pattern").agg(F.count("*").alias("support"), (F.sum("worth") / (F.count("*") + 1)).alias("trust"))
        # the mean over an identifier's patterns: being seen in many places proves nothing; half of them at least must say something
        belief = F.when(2 * F.count("trust") >= F.count("*"), 1 - F.exp(F.avg(F.log(1 - F.col("trust"))))).otherwise(0.0)
        judged = links.join(patterns.where(F.col("support") >= LEAST_SUPPORT), "pattern", "left").groupBy("value").agg(
            F.max("seed").alias("known"), belief.alias("belief"))
        links = materialize(links.drop("worth").join(judged.select("value", F.greatest("known", "belief").alias("worth")), "value"), f"{folder}/links{k}")
    return links.where((F.col("seed") == 0) & (F.col("worth") >= ACCEPTED)).select("value").distinct()


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(found: DataFrame) -> DataFrame:
    """``found`` with each span in ``text`` replaced by its kind in angle brackets; ``base`` and ``spans`` go.

    Overlapping spans are replaced as one, named after the first.  A column
    ``n_chars`` is set to the new length where the text changed.
    """
    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & F.coalesce(F.try_element_at(done, F.lit(-1))["end"] > s["start"], F.lit(False)),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    merged = F.aggregate("spans", F.array().cast(SPANS), merge)
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    previous = lambda i: F.coalesce(F.get(F.col("__merged"), i - 1)["end"], F.lit(0))
    parts = F.transform("__merged", lambda s, i: F.concat(F.substring(F.col("text"), previous(i) + 1, s["start"] - previous(i)), F.get(names, s["kind"])))
    tail = F.substring(F.col("text"), F.element_at("__merged", -1)["end"] + 1, F.length("text"))
    changed = F.size("__merged") > 0
    out = found.withColumn("__merged", merged).withColumn("text", F.when(changed, F.concat(F.array_join(parts, ""), tail)).otherwise(F.col("text")))
    if "n_chars" in out.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(out.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.drop("__merged", "base", "spans")
