"""The course statistics application: professor hours once, then both view streams.

    python -m kestrel.streaming.apps --data DIR --root DIR [--every "10 seconds"]

The view stream is the ``video_views`` files of ``DIR``; new files are picked up
as they arrive. Both streaming queries print the rows they change every
trigger and keep their checkpoints under ``--root``, so a restarted application
continues without losing or recounting views. Stop it with Ctrl-C.
"""

from __future__ import annotations

import argparse

from kestrel.operators import courses as ops
from kestrel.session import build_session
from kestrel.sources.sinks import console_sink
from kestrel.sources.tables import load_table
from kestrel.streaming.jobs import table_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel.streaming.apps")
    parser.add_argument("--data", required=True)
    parser.add_argument("--root", required=True)
    parser.add_argument("--every", default="10 seconds")
    parser.add_argument("--master", default="local[4]")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name="course-stats")
    profs = load_table(spark, args.data, "profs")
    courses = load_table(spark, args.data, "courses").cache()
    videos = load_table(spark, args.data, "videos").cache()
    console_sink(ops.hours_per_professor(profs, courses), 30)

    views = table_stream(spark, args.data, "video_views", glob="*.parquet")
    windows = ops.watch_time_windows_stream(views, videos)
    share = ops.view_share_stream(views, videos, courses)
    started = []
    for name, df in (("watch-time", windows), ("view-share", share)):
        started.append(df.writeStream.outputMode("update").format("console")
                       .option("numRows", 30).option("truncate", False)
                       .option("checkpointLocation", f"{args.root}/{name}")
                       .trigger(processingTime=args.every).start())
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in started:
            query.stop()


if __name__ == "__main__":
    main()
