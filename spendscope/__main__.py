"""Command line: run the daily refresh of one extracts folder into one run folder, or check a finished run."""

from __future__ import annotations

import argparse
import sys

from spendscope.plans.runner import RUN_DATA, STEPS, TABLES, check_finished_run, daily_run
from spendscope.session import build_session
from spendscope.sources.tables import read_stored, read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendscope", description=__doc__)
    parser.add_argument("source", help="folder holding the source extracts")
    parser.add_argument("store", help="run folder (shared by the cluster) for tables and run data")
    parser.add_argument("--resume", action="store_true",
                        help="keep tables whose write already committed in the run folder")
    parser.add_argument("--accept", action="store_true",
                        help="make this run's values the reference of later runs in this folder, if no rule fails")
    parser.add_argument("--check", action="store_true",
                        help="only run the rules on the tables of a finished run, against the lines that the extracts hold now")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.check:
        failed = check_finished_run(f"{args.store}/{TABLES}", read_table(spark, args.source, "contratacao_item")).where("NOT passou").collect()
        for rule in failed:
            print(f"{rule.regra}: {rule.violacoes}", *rule.amostra, sep="\n  ", file=sys.stderr)
        return 1 if failed else 0
    record = daily_run(spark, args.source, args.store, reuse=args.resume, accept=args.accept).first()
    print(record.asDict())
    for step in read_stored(spark, f"{args.store}/{RUN_DATA}", STEPS).where("falhou").collect():
        print(step.erro, file=sys.stderr)
    return 0 if record.ok else 1


if __name__ == "__main__":
    sys.exit(main())
