"""Hot pages as a continuously running stream with a ten-second watermark.

A window is ranked once the watermark, ten seconds behind the latest request, has passed its end. Requests are counted per
URL and pane, see :mod:`eventkiln.streaming.page_panes`, so the stream's state holds the last ten minutes of requests and
not a count per URL and window, of which every request has 120.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventkiln.streaming.common import run_folder
from eventkiln.streaming.page_panes import ranked_pages, start_page_panes


def start_hot_pages_stream(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True):
    """Rank the three most requested URLs of each ten-minute window sliding by five seconds; read them with ``ranked_pages``."""
    return start_page_panes(spark, source_dir, output, checkpoint, "10 min", "5 s", "10 s", 3, max_files, available_now)


def hot_pages_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the hot-pages stream over the access log and return the ranked windows it emitted."""
    run = run_folder(spark, "hot_pages_stream")
    q = start_hot_pages_stream(spark, base_dir, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return ranked_pages(spark, os.path.join(run, "out"))
