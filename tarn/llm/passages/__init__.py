"""Find and remove exact and near-duplicates of passages from earlier documents."""

from tarn.llm.passages.dedup import find_repeats, remove_repeats
from tarn.llm.passages.windows import PassageRule

__all__ = ["PassageRule", "find_repeats", "remove_repeats"]
