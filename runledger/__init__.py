"""Build data models, record evidence of every build and report on build health with Spark."""

from runledger.session import build_session
from runledger.settings import Limits, Settings

__all__ = ["Limits", "Settings", "build_session"]
