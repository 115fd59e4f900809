"""Command line: ``python -m sendlist`` (or ``spark-submit`` of this module).

    python -m sendlist jobs                        list the named jobs
    python -m sendlist run JOB DATA_DIR [--show N] run a named job and print its first rows
    python -m sendlist request DATA_DIR ID [--zip-file CSV]
                                                   run one ledger request by id
    python -m sendlist requests DATA_DIR ID ID ... [--zip-file CSV]
                                                   run several, sharing the profile joins

Without ``--master`` the session takes its master from spark-submit or the
environment.
"""

from __future__ import annotations

import argparse
import sys

from sendlist.jobs import audiences, batches, exports, ledger, lists, manifests, people, reports, requests, streams, uploads

MODULES = (audiences, batches, lists, requests, ledger, manifests, exports, people, reports, streams, uploads)


def named_jobs() -> dict:
    """Every public function of the job modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if name.startswith("_") or getattr(fn, "__module__", None) != module.__name__ or code is None:
                continue
            if code.co_argcount == 2 and code.co_varnames[:2] == ("spark", "data_dir"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sendlist")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    req = sub.add_parser("request")
    req.add_argument("data_dir")
    req.add_argument("request_id", type=int)
    req.add_argument("--zip-file", default=None, help="uploaded ZIP list (CSV, first line a header)")
    many = sub.add_parser("requests")
    many.add_argument("data_dir")
    many.add_argument("request_ids", type=int, nargs="+")
    many.add_argument("--zip-file", default=None, help="uploaded ZIP list (CSV, first line a header)")
    args = parser.parse_args(argv)

    jobs = named_jobs()
    if args.command == "jobs":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    from sendlist.schemas import TABLE_SCHEMAS
    from sendlist.session import build_session, size_shuffle_partitions
    from sendlist.sources.tables import table_path

    spark = build_session(args.master)
    size_shuffle_partitions(spark, [table_path(args.data_dir, name) for name in TABLE_SCHEMAS])
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see `python -m sendlist jobs`")
        jobs[args.job](spark, args.data_dir).show(args.show, truncate=False)
    elif args.command == "request":
        requests.run_ledger_request(spark, args.data_dir, args.request_id, args.zip_file).show(truncate=False)
    else:
        summary, merged = requests.run_ledger_requests(spark, args.data_dir, args.request_ids, args.zip_file)
        for outcome in (summary, merged):
            outcome.show(max(1, outcome.count()), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
