"""Cleaning, alerting, curation and analytics for indoor climate telemetry on Apache Spark."""

from roomtide.operators.alerting import raise_alerts
from roomtide.operators.curation import curate
from roomtide.operators.validation import clean
from roomtide.rules import DEFAULT_RULES, AlertRule, Rules
from roomtide.session import build_session, prepare_session

__all__ = [
    "DEFAULT_RULES",
    "AlertRule",
    "Rules",
    "build_session",
    "clean",
    "curate",
    "prepare_session",
    "raise_alerts",
]
