"""The cleaned edit history and analyses of contributors, pages and activity over time."""
