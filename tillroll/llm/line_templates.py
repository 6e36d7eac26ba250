"""Removing lines that recur across documents, by a tree of line templates.

As in log parsing, a tree of fixed depth sorts lines by their number of words
and then by their leading words. Lines in one leaf differ in variable fields: a
word with digits, or one that fewer documents have at its place than the line's
other words, becomes a wildcard. What is left is the line's template. A template
that several documents hold stays in the first of them and is dropped from the
others. A long line hardly recurs by chance, so two documents with equal ones
are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import staged

WILDCARD = "<*>"


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _leaf(words: Column, leading_words: int) -> Column:
    """The leaf of a line: its number of words, and the leading ones with variable fields masked."""
    leading = F.array_join(F.slice(words, 1, leading_words), " ")
    return F.xxhash64(F.size(words), F.regexp_replace(leading, "[^ ]*[0-9][^ ]*", WILDCARD))


def _mixed_leaf_templates(docs: DataFrame, lines: DataFrame, min_docs: int, min_constant: float) -> DataFrame:
    """``line`` and ``template`` of those ``lines`` (line, leaf, docs, and where it is seen) whose constant words ``min_docs`` documents have.

    A line's constant words are the share ``min_constant`` of them that most
    documents have at their place in the leaf. Every line of a template has its
    constant words, and only some have each value of a field, so a value ranks
    behind them however many documents there are. Each line's words are read
    from one document that holds it. A word at its place in a leaf is one
    number, so that comparing words moves no text.
    """
    places = lines.groupBy("seen.doc").agg(F.collect_list(F.struct("seen.line_no", "leaf", "line", "docs")).alias("places"))
    texts = docs.join(places, "doc").select("doc", F.split("text", "\n", -1).alias("lines"), F.explode("places").alias("p"))
    read = texts.select("doc", "p.*", _words(F.get("lines", F.col("p.line_no"))).alias("words")).filter(F.xxhash64("words") == F.col("line"))
    word_at = F.transform("words", lambda word, at: F.xxhash64("leaf", at, F.when(word.rlike("[0-9]"), WILDCARD).otherwise(word)))
    # Repeated rows of one document give a line's words several times.
    held = staged(read.select("doc", "line", "docs", word_at.alias("words")).groupBy("doc", "line").agg(F.any_value("docs").alias("docs"), F.any_value("words").alias("words")), "line-words")

    common = held.select("docs", F.explode("words").alias("word")).groupBy("word").agg(F.sum("docs").alias("holders")).filter(F.col("holders") >= min_docs)
    words = held.select("line", F.ceil(min_constant * F.size("words")).cast("int").alias("constants"), F.explode("words").alias("word"))
    ranked = F.sort_array(F.collect_list(F.struct("holders", "word")), asc=False)
    found = words.join(common, "word").groupBy("line", "constants").agg(ranked.alias("ranked")).filter(F.size("ranked") >= F.col("constants"))
    return found.select("line", F.xxhash64(F.slice("ranked.word", F.lit(1), F.col("constants"))).alias("template"))


def line_templates(docs: DataFrame, leading_words: int = 3, min_docs: int = 3, min_constant: float = 0.8, long_words: int = 50) -> DataFrame:
    """The lines of ``docs`` (columns ``doc`` and ``text``) whose template at least ``min_docs`` documents hold, and long ones that recur.

    Columns: ``doc``, ``line_no`` (from 0), ``template``, ``docs`` (how many
    hold it) and ``first_doc``. A line of at least ``long_words`` words that
    several documents hold is a template of its own too, so it can have two
    rows. At least ``min_constant`` of a template's words
    are constant. A leaf that fewer documents reach holds no such template, and
    where all lines of a leaf are equal, they are the template. Words are
    compared in the other leaves alone, once per distinct line. Counts combine
    before each shuffle: a line that a third of all documents hold costs each
    task a row, and the joins on it have their long side split.
    """
    split = docs.filter("doc is not null").select("doc", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    words = split.select("doc", "line_no", _words(F.col("line")).alias("words")).filter(F.size("words") > 0)
    lines = staged(words.select("doc", "line_no", F.xxhash64("words").alias("line"), (F.size("words") >= long_words).alias("long"), _leaf(F.col("words"), leading_words).alias("leaf")), "lines")

    once = lines.groupBy("leaf", "line", "long", "doc").agg(F.min("line_no").alias("line_no"))
    distinct = staged(once.groupBy("leaf", "line", "long").agg(F.count(F.lit(1)).alias("docs"), F.min(F.struct("doc", "line_no")).alias("seen")), "distinct-lines")
    leaves = distinct.groupBy("leaf").agg(F.count(F.lit(1)).alias("lines"), F.sum("docs").alias("reached")).filter(F.col("reached") >= min_docs)
    reached = distinct.join(leaves, "leaf")
    templates = reached.filter("lines = 1").select("line", F.col("leaf").alias("template")).union(_mixed_leaf_templates(docs, reached.filter("lines > 1"), min_docs, min_constant))

    found = staged(lines.select("doc", "line_no", "line").join(templates, "line"), "templates").drop("line")
    recurring = found.groupBy("template").agg(F.count_distinct("doc").alias("docs"), F.min("doc").alias("first_doc")).filter(F.col("docs") >= min_docs)
    equal = distinct.filter("long and docs > 1").select("line", "docs", F.col("seen.doc").alias("first_doc"))
    repeated = lines.filter("long").join(equal, "line").withColumnRenamed("line", "template")
    return found.join(recurring, "template").unionByName(repeated.select("doc", "line_no", "template", "docs", "first_doc"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` without the lines that repeat a template of an earlier document; ``limits`` as for ``line_templates``.

    Every row stays, with all its columns; ``dropped_lines`` counts what its
    text lost. The document with the smallest id keeps its lines, so nothing
    disappears from the table altogether. Rows with one id count as one
    document. Null texts, and rows with a null id, stay as they are.
    """
    slim = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    lost = line_templates(slim, **limits).filter("doc > first_doc").groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("line_no").alias("_lost"))
    lines = F.split(text_col, "\n", -1)
    # array_except also drops repeated values, of which line numbers have none.
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_lost")), lambda i: F.get("_lines", i))
    joined = docs.join(lost, docs[id_col] == F.col("_doc"), "left").withColumn("_lines", F.when(F.col("_lost").isNotNull(), lines))
    text = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns), F.coalesce(F.size("_lost"), F.lit(0)).alias("dropped_lines"))
