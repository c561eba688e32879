WITH {{winners}}
FROM winners
