"""Command-line interface with one subcommand per job."""

import signal
import sys
from collections.abc import Sequence

from quayside.cli.options import build_parser
from quayside.errors import QuaysideError
from quayside.session import get_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if the job raises ``QuaysideError``."""
    args = build_parser().parse_args(argv)
    spark = get_session(f"quayside {args.job.__name__}")
    # Restore the default SIGINT handler: PySpark's fails because it calls the JVM during the interrupted call.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        args.job(spark, args)
    except QuaysideError as error:
        print(f"quayside: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        print("quayside: stopped", file=sys.stderr)
        return 128 + signal.SIGINT
    return 0
