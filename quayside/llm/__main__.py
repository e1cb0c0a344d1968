"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from quayside.cli.commands import plans_in
from quayside.llm import plans
from quayside.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    plans_by_name = plans_in(plans)
    epilog = "\n".join(
        f"{name:19}{plan.__doc__.splitlines()[0]}"
        for name, plan in plans_by_name.items()
    )
    parser = ArgumentParser(
        "quayside.llm",
        None,
        __doc__,
        epilog,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=plans_by_name, metavar="name", help="one of the plans below"
    )
    parser.add_argument("corpus", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    plans_by_name[args.name](
        get_session(f"quayside {args.name}"), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
