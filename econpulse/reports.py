"""Discovery of built-in reports: public functions of the form `(spark, folder) -> DataFrame`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

REPORT_PACKAGES = ("plans", "warehouse", "scoring", "streaming", "models")

Report = Callable[[SparkSession, str], DataFrame]


def _is_report(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )


def discover_reports() -> dict[str, Report]:
    """Return all reports keyed by name, in alphabetical order."""
    reports = {}
    for package_name in REPORT_PACKAGES:
        package = importlib.import_module(f"econpulse.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            reports.update(
                inspect.getmembers(importlib.import_module(module.name), _is_report)
            )
    return dict(sorted(reports.items()))
