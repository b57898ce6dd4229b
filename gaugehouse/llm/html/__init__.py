"""Extract the main text of web pages by labelling their text blocks with a recurrent model."""
