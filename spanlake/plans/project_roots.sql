-- Candidate source roots, one row per database and root: project less 3 characters + _DB/ + project, and the shared root.
SELECT database_name, min(project) AS project, root FROM (
  SELECT database_name, project, substr(project, 1, greatest(length(project) - 3, 0)) || '_DB/' || project AS root
  FROM db_objects WHERE project IS NOT NULL
  UNION
  SELECT database_name, project, 'SharedCode/SharedCode' FROM db_objects)
GROUP BY database_name, root
