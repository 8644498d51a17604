"""Removal of lines that recur across documents, found with a template tree.

As in log parsing, a line descends a tree of fixed depth: its number of tokens,
then its leading tokens.  Tokens holding a digit are variable fields.  Below
the leaf a template fixes the remaining tokens except for one region (a third
of them), which is variable too, so lines that differ in a name, a date or a
number still share a template.  Variable fields are no shared wording: a template
needs a least number of words that are literally the same, and more documents than
an exact copy does unless these words are many.  A long line is a paragraph, and passages recur inside
it: there every sentence counts as a line, with the same templates.
Each document after the first loses the lines whose template recurs; the first
one, by id, keeps them, so no wording is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.common import stored

#: Leading tokens on the path to a leaf, and regions below it.
LEADING_TOKENS = 2
REGIONS = 3
#: Lines shorter than this recur by chance.
SHORT_TOKENS = 8
#: Documents that a key must recur in: exact copies and templates with many literal
#: words; templates with fewer; short lines and those with few words and a number.
LEAST_DOCS = (2, 5, 10)
#: Words that lines must share literally to have a template with a variable region,
#: and those that are too many to be shared by chance.
MIN_LITERAL = 8
SURE_LITERAL = 14
VARIABLE = "<*>"
#: Characters from which on a line is taken sentence by sentence.
LONG_LINE = 200
#: A sentence together with shorter ones than SHORT_TOKENS words before it and,
#: at the end of the line, after it; these parts make up the whole line.
SENTENCE = (
    rf"(?s)\s*+(?:\S++\s++){{{SHORT_TOKENS - 1}}}[^.!?]*+(?:[.!?]++(?!\s|\z)[^.!?]*+)*+(?:[.!?]++\s*+|\z)"
    rf"(?:(?:\S++\s++){{0,{SHORT_TOKENS - 2}}}\S*+\z)?|.+"
)


def template_keys(line: Column) -> Column:
    """Keys of a line: of its exact text, and of the templates that it fits.  Their
    two lowest bits are places in LEAST_DOCS.  A blank line has none."""
    blanked = F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", VARIABLE)

    def key(hashed: Column, place: Column | int) -> Column:
        return F.shiftleft(F.shiftright(hashed, 2), 2).bitwiseOR(F.lit(place).cast("bigint"))

    def tokenised(has_digit: Column) -> Column:
        tokens = F.array_remove(F.split(F.when(has_digit, blanked).otherwise(line), r"\s+"), "")
        return F.struct(tokens.alias("t"), has_digit.alias("has_digit"))

    # values used more than once are bound by a lambda, so that each is computed once
    def of_region(r: Column) -> Column:
        plain, kept = (F.size(r["before"]) + F.size(r["after"]), F.size(F.array_remove(r["before"], VARIABLE)) + F.size(F.array_remove(r["after"], VARIABLE)))
        literal = F.when(r["has_digit"], kept).otherwise(plain)
        few = F.when(literal < SURE_LITERAL, 1).otherwise(0)
        return F.when(literal >= MIN_LITERAL, key(F.xxhash64(r["n"], r["region"], r["before"], r["after"]), few))

    def of_line(x: Column) -> Column:
        t, n, width = x["t"], F.size(x["t"]), F.ceil((F.size(x["t"]) - LEADING_TOKENS) / REGIONS).cast("int")

        def without(region: int) -> Column:
            before, after = F.slice(t, 1, width * region + LEADING_TOKENS), F.slice(t, width * (region + 1) + LEADING_TOKENS + 1, n)
            return F.struct(n.alias("n"), F.lit(region).alias("region"), before.alias("before"), after.alias("after"), x["has_digit"].alias("has_digit"))

        is_short = (n < SHORT_TOKENS) & (F.length(line) <= LONG_LINE)
        copy = F.array(key(F.xxhash64(F.trim(line)), F.when(is_short, 2).otherwise(0)))
        # with few words, only the fields with digits are variable
        mostly_literal = x["has_digit"] & (2 * F.size(F.array_remove(t, VARIABLE)) >= n)
        whole = F.when(mostly_literal, F.array_append(copy, key(F.xxhash64(n, t), 2))).otherwise(copy)
        templates = F.array_compact(F.transform(F.array(*map(without, range(REGIONS))), of_region))
        return F.when(n == 0, F.array().cast("array<bigint>")).when(n < MIN_LITERAL + LEADING_TOKENS, whole).otherwise(F.concat(copy, templates))

    return F.flatten(F.transform(F.transform(F.array(line.rlike("[0-9]")), tokenised), of_line))


def sentences(line: Column) -> Column:
    """Parts of a long line that count as lines of their own."""
    return F.regexp_extract_all(line, F.lit(SENTENCE), F.lit(0))


def line_keys(line: Column) -> Column:
    """Keys of a line's templates, or of those of its sentences."""
    return F.when(F.length(line) > LONG_LINE, F.flatten(F.transform(sentences(line), template_keys))).otherwise(template_keys(line))


def without_templates(line: Column, dropped: Column) -> Column:
    """What a line keeps when the ``dropped`` templates go: an array of one
    text, or of none."""
    parts = F.filter(sentences(line), lambda part: ~F.arrays_overlap(template_keys(part), dropped))
    long = F.filter(F.array(F.array_join(parts, "")), lambda rest: rest != "")
    short = F.filter(F.array(line), lambda whole: ~F.arrays_overlap(template_keys(whole), dropped))
    return F.when(F.length(line) > LONG_LINE, long).otherwise(short)


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text_col``; every row and
    every other column stays.

    NULL texts stay NULL; a text whose lines all recur becomes empty.  Rows
    with equal ids are no copies of each other.  Rows without an id keep their
    text, though their lines count towards templates.
    """
    lines = F.split(docs[text_col], "\n")
    templates = F.array_distinct(F.flatten(F.transform(lines, line_keys)))
    keys = stored(docs.sparkSession, docs.select(F.col(id_col).alias("line_doc"), F.explode(templates).alias("template")), "line_templates")
    least = F.get(F.array(*map(F.lit, LEAST_DOCS)), F.col("template").bitwiseAND(F.lit(3)).cast("int"))
    recurring = (
        keys.groupBy("template")
        .agg(F.count("*").alias("n_docs"), F.min("line_doc").alias("first_doc"))
        .where(F.col("n_docs") >= least)
    )
    repeated = keys.join(recurring, "template").where(F.col("line_doc") > F.col("first_doc"))
    dropped = repeated.groupBy("line_doc").agg(F.collect_set("template").alias("dropped_templates"))
    gone = dropped["dropped_templates"]
    kept = F.flatten(F.transform(lines, lambda line: without_templates(line, gone)))
    text = F.when(gone.isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(dropped, docs[id_col] == dropped["line_doc"], "left")
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])


def line_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text free of recurring lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_recurring_lines(docs.select("doc_id", "text"))
