"""Exact Jaccard similarity join over documents' word shingles."""

from tarn.llm.jaccard.join import drop_near_duplicates, similarity_join

__all__ = ["drop_near_duplicates", "similarity_join"]
