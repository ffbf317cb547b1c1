"""Extract the main text of web pages by detecting boilerplate shared across each site's pages."""
