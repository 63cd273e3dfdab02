"""Result tables that are updated incrementally from new rows, without rescanning the raw history."""
