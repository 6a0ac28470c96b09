"""DataFrame -> DataFrame operators: the building blocks of every lotdesk job."""
