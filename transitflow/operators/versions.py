"""Raw files that a later delivery repeats or corrects.

Two files are versions of one delivery if they share more than half of the
lines of the larger one. Files with equal lines are taken together first. For
the rest, any two versions share at least one of the rarest half of their
lines, so only files that meet in such a line are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.operators.quality import row_fingerprint
from transitflow.schema import RAW_COLUMNS, SOURCE_COLUMN
from transitflow.sources.workspace import ensure_checkpoint_dir


def line_id() -> Column:
    """128-bit identity of a raw line; NULL differs from every text."""
    return F.struct(*[row_fingerprint(RAW_COLUMNS, seed).alias(seed) for seed in "ab"])


def _contents(lines: DataFrame) -> DataFrame:
    """``(file, n, content)``: how many lines a file has, and a digest that equal files share."""
    digest = [F.sum(F.col(f"line.{part}").cast("decimal(38,0)")) for part in "ab"]
    return lines.groupBy("file").agg(F.count("*").alias("n"), F.struct(F.count("*"), *digest).alias("content"))


def _rare_lines(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(file, n, line)``: lines shared with another file, from the rarest up to half of the file's lines.

    Lines that equally many files share are taken together, so a histogram for
    each file decides, and no file's lines are sorted.
    """
    holders = lines.groupBy("line").agg(F.count("*").alias("holders"))
    counted = lines.join(holders, "line")
    upto = Window.partitionBy("file").orderBy("holders")
    steps = counted.groupBy("file", "holders").agg(F.count("*").alias("here"))
    steps = steps.withColumn("before", F.sum("here").over(upto) - F.col("here")).join(sizes, "file")
    # Two versions share more than half, so they cannot miss each other in the other half plus one line.
    steps = steps.where((F.col("holders") > 1) & (F.col("before") < F.ceil(F.col("n") / 2)))
    return counted.join(steps.select("file", "holders", "n"), ["file", "holders"]).select("file", "n", "line")


def _shared(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Number of lines in common for each pair ``(x, y)``; pairs without any are missing."""
    left = lines.select(F.col("file").alias("x"), "line")
    right = lines.select(F.col("file").alias("y"), "line")
    return pairs.join(left, "x").join(right, ["y", "line"]).groupBy("x", "y").agg(F.count("*").alias("both"))


def similar_files(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(x, y, both)`` in both directions for files of which either holds more than half of the other's lines."""
    rare = _rare_lines(lines, sizes)
    x = rare.select(F.col("file").alias("x"), F.col("n").alias("nx"), "line")
    y = rare.select(F.col("file").alias("y"), F.col("n").alias("ny"), "line")
    near = (F.col("x") < F.col("y")) & (2 * F.least("nx", "ny") > F.greatest("nx", "ny"))
    pairs = x.join(y, "line").where(near).select("x", "y", "nx", "ny").distinct().checkpoint()
    found = pairs.join(_shared(pairs.select("x", "y"), lines), ["x", "y"]).where(2 * F.col("both") > F.greatest("nx", "ny")).select("x", "y", "both").checkpoint()
    return found.unionAll(found.select(F.col("y").alias("x"), F.col("x").alias("y"), "both"))


def raw_lines(trips: DataFrame) -> DataFrame:
    """``(file, line)``: the distinct lines of each file."""
    return trips.select(F.col(SOURCE_COLUMN).alias("file"), line_id().alias("line")).distinct()


def replaced_files(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Files that have a later version, with the latest one and how many lines stayed, went and came.

    A file's age is that of its entry in the raw zone; without one it is older
    than all others. Of equally old files, the name that sorts later is later.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    lines = raw_lines(trips).checkpoint()
    ages = listing.where("zone = 'raw'").groupBy(F.col("name").alias("file")).agg(F.max("modified_ms").alias("ms"))
    files = _contents(lines).join(ages, "file", "left").withColumn("age", F.struct(F.coalesce("ms", F.lit(-(2**63))).alias("ms"), F.col("file")))
    # One file stands for all with equal lines.
    same = files.groupBy("content").agg(F.min("file").alias("class"), F.max("age").alias("last"), F.max("n").alias("n"))
    files = files.join(same.select("content", "class"), "content").select("file", "class", "age", "n").checkpoint()
    same = same.select("class", "last", "n").checkpoint()

    firsts = lines.join(same.select(F.col("class").alias("file")), "file", "left_semi")
    links = similar_files(firsts, same.select(F.col("class").alias("file"), "n"))
    near = links.select(F.col("x").alias("class"), F.col("y").alias("other"), "both").unionAll(same.select("class", F.col("class").alias("other"), F.col("n").alias("both")))
    last = near.join(same.select(F.col("class").alias("other"), "last", F.col("n").alias("size")), "other")
    last = last.groupBy("class").agg(F.max(F.struct("last", "both", "size")).alias("by"))
    found = files.join(last, "class").where(F.col("by.last") > F.col("age"))
    return found.select(
        F.col("file").alias(SOURCE_COLUMN),
        F.col("by.last.file").alias("replaced_by"),
        F.col("by.both").alias("kept_lines"),
        (F.col("n") - F.col("by.both")).alias("withdrawn_lines"),
        (F.col("by.size") - F.col("by.both")).alias("added_lines"),
    )


def changed_lines(trips: DataFrame, replaced: DataFrame) -> DataFrame:
    """``(source_file, replaced_by, change, raw columns)``: each line withdrawn from or added to a replaced file."""
    names, parts = (SOURCE_COLUMN, "replaced_by"), []
    lines = raw_lines(trips)
    for change, held, other in (("withdrawn", *names), ("added", *reversed(names))):
        pairs = replaced.where(f"{change}_lines > 0").select(*names)
        rows = trips.withColumnRenamed(SOURCE_COLUMN, "file").withColumn("line", line_id())
        rows = pairs.join(rows, F.col(held) == F.col("file")).drop("file")
        rest = lines.withColumnRenamed("file", other)
        parts.append(rows.join(rest, [other, "line"], "left_anti").select(*names, F.lit(change).alias("change"), *RAW_COLUMNS).distinct())
    return parts[0].unionAll(parts[1])
