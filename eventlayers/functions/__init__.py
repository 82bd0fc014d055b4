"""Column expressions shared by every layer: time text, payload checks, keys."""

from eventlayers.functions.keys import hash_key
from eventlayers.functions.time import utc_date, utc_text

__all__ = ["hash_key", "utc_date", "utc_text"]
