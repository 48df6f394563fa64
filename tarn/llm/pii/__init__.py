"""Detect and redact PII with native Spark expressions, without Python on the executors."""

from tarn.llm.pii.candidates import KINDS
from tarn.llm.pii.detector import Detector, fit_detector
from tarn.llm.pii.examples import starter_examples

__all__ = ["KINDS", "Detector", "fit_detector", "starter_examples"]
