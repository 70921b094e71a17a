"""Run one query over a folder of Parquet tables.

    python -m tidewater QUERY FOLDER [--output PATH] [--format parquet|text]
                        [--partition-by COL] [--show N] [--master URL]

Without ``--output`` the first rows are shown. ``--format text`` writes the
result's single string column (``line`` or ``value``) as text lines.
"""

from __future__ import annotations

import argparse
import inspect

from tidewater.plans import keyed, lines, log, offsets, orders, words


def available() -> dict:
    """Every query function of the plan modules: public, taking (spark, folder)."""
    out = {}
    for module in (keyed, lines, log, offsets, orders, words):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    found = available()
    ap = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("query", choices=sorted(found))
    ap.add_argument("folder", help="folder holding NAME.parquet tables")
    ap.add_argument("--output")
    ap.add_argument("--format", choices=["parquet", "text"], default="parquet")
    ap.add_argument("--partition-by")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--master")
    args = ap.parse_args(argv)

    from tidewater.session import build_session

    spark = build_session(args.master)
    df = found[args.query](spark, args.folder)
    if not args.output:
        df.show(args.show, truncate=False)
        return
    if args.format == "text":
        col = "line" if "line" in df.columns else "value"
        df.select(df[col].alias("value")).write.text(args.output)
        return
    writer = df.write
    if args.partition_by:
        writer = writer.partitionBy(args.partition_by)
    writer.parquet(args.output)


if __name__ == "__main__":
    main()
