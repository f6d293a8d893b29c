"""Entity resolution for books, publishers and authors with inconsistent spellings."""
