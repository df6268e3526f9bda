"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library imports this subpackage. Operators read only the columns they name.
Those that return documents pass all other columns through, except that an output column overwrites
an input column of the same name. Empty input always produces empty output.
"""
