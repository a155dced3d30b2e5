"""Command-line interface: `python -m starloom <command> ...`."""
