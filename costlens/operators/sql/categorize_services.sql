SELECT DISTINCT service_name, service_category FROM canonical
