"""Reports on reviews, books and traffic, implemented as DataFrame transformations."""
