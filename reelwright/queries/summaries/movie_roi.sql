SELECT * FROM ${roi_projection} WHERE ROI BETWEEN -2 AND 20
