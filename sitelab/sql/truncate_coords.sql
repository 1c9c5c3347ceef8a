-- Every coordinate row with its texts cut two characters after the point, x choosing whether to cut.
SELECT upper(rtrim(sys_loc_code)) AS sys_loc_code, x_coord, y_coord,
       CASE WHEN strpos(x_coord, '.') > 0 THEN left(x_coord, strpos(x_coord, '.') + 2) ELSE x_coord END AS x_cut,
       CASE WHEN x_coord IS NULL THEN NULL
            WHEN strpos(x_coord, '.') > 0 THEN left(y_coord, strpos(y_coord, '.') + 2) ELSE y_coord END AS y_cut
FROM location_coord
