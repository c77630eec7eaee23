"""Indexing labelled images, from a folder or from a table of file contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table


def image_label_index(spark: SparkSession, image_dir: str) -> DataFrame:
    """Origin, height, width, channels, OpenCV mode and label of every readable image under ``image_dir``.

    Images sit in one folder per label. Folders named ``label=<value>`` are
    discovered as a partition column by the image source; for other folder
    names the label is the name of the image's parent folder. Files that
    cannot be decoded are dropped.
    """
    images = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", False).load(image_dir)
    if "label" in images.columns:
        label = F.col("label").cast("string")
    else:
        label = F.regexp_extract(F.col("image.origin"), r"/([^/]+)/[^/]+$", 1)
    return images.select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"),
        label.alias("label"),
    )


def png_label_index(files: DataFrame) -> DataFrame:
    """The same index for PNG files kept in a table of ``path`` and ``content``.

    Only the file's header is read. Rows that hold no PNG image are dropped.
    """
    head = F.substring(F.hex(F.substring("content", 1, 29)), 1, 58)

    def number(at: int, size: int) -> Column:
        return F.conv(F.substring(head, 2 * at + 1, 2 * size), 16, 10).cast("int")

    # Channels by colour type: grey, colour, palette (read as colour), grey and colour with transparency.
    channels = F.element_at(F.create_map(*map(F.lit, (0, 1, 2, 3, 3, 3, 4, 4, 6, 4))), number(25, 1))
    return files.where(F.length("content") >= 33).where(head.startswith("89504E470D0A1A0A0000000D49484452")).select(
        F.col("path").alias("origin"),
        number(20, 4).alias("height"),
        number(16, 4).alias("width"),
        channels.alias("n_channels"),
        # OpenCV type of 8-bit pixels.
        ((channels - 1) * 8).alias("mode"),
        F.regexp_extract("path", r"([^/=]+)/[^/]+$", 1).alias("label"),
    )


def labelled_image_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, channels and label of every readable image of the labelled collection."""
    return png_label_index(read_table(spark, tables_dir, "labelled_images"))
