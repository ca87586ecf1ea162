"""Extract evidence on taxi industry working hours from saved searches and web pages. No pages are fetched."""
