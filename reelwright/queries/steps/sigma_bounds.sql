SELECT measure, mean - 3 * stddev AS lower_bound, mean + 3 * stddev AS upper_bound FROM ${column_moments}
