SELECT test FROM ${test_counts}
