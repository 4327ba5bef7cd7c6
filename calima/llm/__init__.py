"""Text corpus preparation for language-model training: search, scanning, filtering, deduplication and packing."""

from calima.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
