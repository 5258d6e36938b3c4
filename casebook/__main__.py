"""Run one job from the command line and write its result as Parquet.

    python -m casebook reports.yearly_suspect_crime_mean /data/cases /out/yearly
    python -m casebook lookups.crimes_in_year /data/cases /out/y2003 year=2003

Parameters after the output path are name=value pairs; values that look
like integers are passed as integers.
"""

from __future__ import annotations

import importlib
import sys

from casebook.session import get_session


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    job, folder, out, *params = argv
    module_name, _, function_name = job.rpartition(".")
    function = getattr(importlib.import_module(f"casebook.plans.{module_name}"), function_name)
    kwargs = dict(p.split("=", 1) for p in params)
    spark = get_session(f"casebook {job}")
    function(spark, folder, **{k: _value(v) for k, v in kwargs.items()}).write.parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
