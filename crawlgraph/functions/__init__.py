"""Column expressions for crawl data: text, URLs, dates, HTTP, charsets and HTML."""
