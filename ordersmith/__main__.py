"""Run one job from the command line and write its result as Parquet.

    python -m ordersmith list
    python -m ordersmith JOB DATA_DIR OUT_DIR [PARAMETER=VALUE ...]

Jobs are the functions in ``ordersmith.plans`` whose first two parameters are
``spark`` and ``data_dir`` and that return a DataFrame; a ``_job`` suffix is
dropped from the name.  Their
further parameters can be set by name, e.g. ``run_date=2025-07-02 archive_path=/shared/archive``;
dates are ISO dates.  The
session comes from the environment (``spark-submit`` settings), so the
cluster's ``spark.checkpoint.dir`` is used as is.
"""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import DataFrame

from . import plans
from .session import build_session


def jobs() -> dict:
    """Job name -> function, for every ``(spark, data_dir, ...)`` function in the plans."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",
                                                                                             DataFrame):
                found[name[:-4] if name.endswith("_job") else name] = fn
    return found


def parameters(job, settings: list[str]) -> dict | None:
    """``name=value`` settings as arguments of ``job``, typed like its defaults; None if one does not fit."""
    known = inspect.signature(job).parameters
    out = {}
    for setting in settings:
        name, given, value = setting.partition("=")
        if not given or name not in list(known)[2:]:
            return None
        default = known[name].default
        try:
            if isinstance(default, dt.date):
                out[name] = dt.date.fromisoformat(value)
            else:
                out[name] = type(default)(value) if isinstance(default, (int, float)) else value
        except ValueError:
            return None
    return out


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    available = jobs()
    if not args or args[0] == "list":
        print("\n".join(sorted(available)))
        return 0
    settings = parameters(available[args[0]], args[3:]) if len(args) >= 3 and args[0] in available else None
    if settings is None:
        print(__doc__, file=sys.stderr)
        return 2
    name, data_dir, out_dir = args[:3]
    spark = build_session(app_name=f"ordersmith-{name}")
    result = available[name](spark, data_dir, **settings)
    result.write.mode("overwrite").parquet(out_dir)
    print(f"{name}: wrote {spark.read.parquet(out_dir).count()} rows to {out_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
