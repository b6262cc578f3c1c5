"""Command line: settle XML leg files and JSON map documents into XML instructions.

    python -m ledgerflow --transfers 'legs/*.xml' --accounts 'maps/*.json' --output out/ [--check]

Runs on the session's master (spark-submit sets it); prints the reduction figures.
"""

from __future__ import annotations

import argparse
import json


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("--transfers", required=True, help="XML leg files: a file, folder or glob")
    parser.add_argument("--accounts", required=True, help="JSON portfolio-to-account documents")
    parser.add_argument("--output", required=True, help="folder for the Transfers/Transfer XML instructions")
    parser.add_argument("--check", action="store_true", help="write only when every position is kept")
    args = parser.parse_args(argv)

    from ledgerflow.plans.settle import settle_paths
    from ledgerflow.session import build_session
    spark = build_session()
    result = settle_paths(spark, args.transfers, args.accounts, args.output, check=args.check)
    print(json.dumps({**result.stats, **(result.summary or {})}, default=str))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
