"""CLI entry point. Run ``python -m cupel COMMAND``, or pass the same arguments through ``spark-submit``."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from cupel.cli.arguments import build_parser
from cupel.errors import CupelError
from cupel.session import build_session
from cupel.settings import Settings, load_settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    arguments = build_parser().parse_args(argv)
    try:
        settings = (
            load_settings(arguments.settings) if arguments.settings else Settings()
        )
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("cupel").setLevel(arguments.log_level or settings.log_level)
        arguments.command(build_session(settings.app_name), settings, arguments)
    except CupelError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
