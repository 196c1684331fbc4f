"""Integer-only Jaccard checks, so rounding never drops a pair exactly at the threshold."""


def meets_jaccard_threshold(intersection_size, size_a, size_b, percent: int):
    """Return whether Jaccard similarity is at least `percent` / 100. Accepts columns or arrays."""
    return (100 + percent) * intersection_size >= percent * (size_a + size_b)


def meets_jaccard_threshold_by_difference(
    symmetric_diff_size, size_a, size_b, percent: int
):
    """Check the Jaccard threshold using the size of the sets' symmetric difference."""
    return (100 + percent) * symmetric_diff_size <= (100 - percent) * (size_a + size_b)
