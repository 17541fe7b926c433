"""Operators that prepare web and chat text for language-model training."""

from .._ship import ship_by_value

ship_by_value()
