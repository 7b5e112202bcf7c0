tp > 0 AND 5 * tp >= 4 * (tp + fp) AND 10 * tp >= 7 * (tp + fn) AND 8 * tp >= 3 * (2 * tp + fp + fn)
