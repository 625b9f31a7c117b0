"""Idempotent Spark jobs that load, validate and report on exam results and daily market prices."""

from scoretape.session import build_session
from scoretape.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
