"""Generic table operators; they know nothing about HR beyond the arguments they get."""
