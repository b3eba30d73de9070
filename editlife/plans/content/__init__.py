"""Analysis of edit content: reverts, removals, words, links and authorship."""
